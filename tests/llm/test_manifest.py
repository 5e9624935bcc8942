"""The Merkle manifest against one built by a plain loop.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import manifest


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves: list[str], fanout: int) -> list[list[str]]:
    found = [leaves]
    while len(found[-1]) > 1:
        found.append([digest("".join(found[-1][i:i + fanout])) for i in range(0, len(found[-1]), fanout)])
    return found


def siblings(found: list[list[str]], at: int, fanout: int) -> list[tuple[int, list[str]]]:
    steps = []
    for level in found[:-1]:
        first = at // fanout * fanout
        steps.append((at - first, [level[i] for i in range(first, min(first + fanout, len(level))) if i != at]))
        at //= fanout
    return steps


@pytest.mark.parametrize(("fanout", "block_leaves"), [(2, 4), (3, 9), (2, 16384), (5, 1)])
def test_roots_and_proofs(spark, fanout, block_leaves):
    draw = random.Random(5)
    sizes = {"en": 77, "de": 1, None: 9, "": 4, "é": 16, "z": 33}
    rows = [(draw.randrange(10**9), lang, f"text {draw.random()}") for lang, n in sizes.items() for _ in range(n)]
    rows += [(None, "en", None), (None, "en", None), (7, "en", ""), (7, "en", "x" * 100_000)]
    frame = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, lang string, text string, root string").repartition(5)
    frame = frame.withColumn("leaf", manifest.row_digest("doc_id", "text"))
    proven = manifest.build_manifest(frame, "leaf", "lang", "doc_id", fanout, block_leaves)
    found = proven.withColumn("folded", manifest.folded_root(F.col("leaf"), F.col("proof"))).withColumn(
        "forged", manifest.folded_root(F.sha2(F.lit("other"), 256), F.col("proof"))).collect()

    def value(x):
        return "-" if x is None else f"{len(str(x).encode())}:{x}"

    own = {lang: tree([leaf for _, _, leaf in sorted((doc is not None, doc or 0, digest(value(doc) + value(text)))
                                                     for doc, at, text in rows if at == lang)], fanout) for lang in sizes}
    order = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    top = tree([own[lang][-1][0] for lang in order], fanout)
    wanted = sorted((leaf, own[lang][-1][0], str(siblings(own[lang], i, fanout) + siblings(top, order.index(lang), fanout)))
                    for lang in sizes for i, leaf in enumerate(own[lang][0]))
    assert sorted((r["leaf"], r["subroot"], str([(s["place"], s["others"]) for s in r["proof"]])) for r in found) == wanted
    assert {r["root"] for r in found} == {r["folded"] for r in found} == {top[-1][0]}
    assert top[-1][0] not in {r["forged"] for r in found}


def test_small_tables(spark):
    frame = spark.createDataFrame([(1, "en", digest("a"))], "doc_id long, lang string, leaf string")
    only = manifest.build_manifest(frame, "leaf", "lang", "doc_id").first()
    assert (only["root"], only["subroot"], only["proof"]) == (digest("a"), digest("a"), [])
    assert manifest.build_manifest(frame.limit(0), "leaf", "lang", "doc_id").count() == 0
