"""Business rules stated as data: state machines, route rules, screening texts.

These values must equal the rules the ledger's services enforce.
"""

from __future__ import annotations

# Settlement lifecycle: the normal path, and FAILED reachable from each of its first four states.
SETTLEMENT_PATH = ["PENDING", "APPROVED", "SIGNED", "BROADCASTED", "CONFIRMED"]
SETTLEMENT_EDGES = [
    ("PENDING", "APPROVED"), ("APPROVED", "SIGNED"), ("SIGNED", "BROADCASTED"),
    ("BROADCASTED", "CONFIRMED"),
    ("PENDING", "FAILED"), ("APPROVED", "FAILED"), ("SIGNED", "FAILED"), ("BROADCASTED", "FAILED"),
]
SETTLEMENT_FIRST = "PENDING"
SETTLEMENT_TERMINAL = ["CONFIRMED", "FAILED"]
SETTLEMENT_STATUSES = ["PENDING", "APPROVED", "SIGNED", "BROADCASTED", "CONFIRMED", "FAILED"]

# Business-transaction lifecycle: the same path in lower case, plus pending -> rejected.
TRANSACTION_EDGES = [
    ("pending", "approved"), ("approved", "signed"), ("signed", "broadcasted"),
    ("broadcasted", "confirmed"), ("pending", "rejected"),
    ("pending", "failed"), ("approved", "failed"), ("signed", "failed"), ("broadcasted", "failed"),
]
TRANSACTION_FIRST = "pending"
TRANSACTION_TERMINAL = ["confirmed", "failed", "rejected"]

# Signatures a settlement needs before it may be SIGNED.
QUORUM_THRESHOLD = 2

# Gateway route rules in declared order: method, path prefix, roles besides ADMIN and SYSTEM.
ROUTE_RULES = [
    (1, "POST", "/v1/compliance/screen", ["COMPLIANCE_OFFICER"]),
    (2, "POST", "/v1/ledger/journal", ["TRADER"]),
    (3, "GET", "/v1/ledger/balance", ["TRADER", "AUDITOR"]),
    (4, "POST", "/v1/settlement", ["SETTLEMENT_AGENT"]),
    (5, "POST", "/v1/settlement/transition", ["SETTLEMENT_AGENT"]),
    (6, "GET", "/v1/settlement", ["TRADER", "AUDITOR"]),
    (7, "POST", "/v1/sign", ["SIGNER"]),
]
# Roles that pass every route rule, and the only ones that pass an unmatched route.
SUPER_ROLES = ["ADMIN", "SYSTEM"]

# Screening types and decision texts; <id> is the entity id as submitted.
SCREENING_TYPES = ["KYC", "AML", "SANCTIONS", "PEP", "FULL"]
DEFAULT_SCREENING_TYPE = "FULL"
SANCTIONS_CLEARED = "Entity cleared all sanctions lists"
SANCTIONS_BLOCKED = "Entity {id} found on sanctions list"
PEP_CLEARED = "Entity not a PEP"
PEP_BLOCKED = "Entity {id} identified as PEP"
AML_CLEARED = "AML screening passed"
AML_BLOCKED = "AML risk threshold exceeded"
KYC_DONE = "Full screening completed"

# Settlement types and request defaults.
SETTLEMENT_TYPES = ["dvp", "pvp", "standard", "collateral"]
DEFAULT_SETTLEMENT_TYPE = "standard"
DEFAULT_CURRENCY = "USD"

# Service defaults for a missing request context.
GATEWAY_ACTOR, GATEWAY_ROLE = "SYSTEM/api-gateway", "SYSTEM"
CONSUMER_ACTOR, CONSUMER_ROLE = "SYSTEM/event-consumer", "SYSTEM"

# Responses the gateway itself produces; they are never cached under an idempotency key.
UNCACHED_CODES = [401, 403, 404]

# Dead-letter defaults for a failed outbox send.
DLQ_RETRY_COUNT, DLQ_MAX_RETRIES = 1, 5


def longest_path(edges: list[tuple[str, str]], first: str) -> int:
    """Number of transitions on the longest path from "no state" through ``first``.

    Bounds how many transitions one entity can ever accept, which bounds the
    rounds of the admission fold.  The machines are acyclic."""
    succ: dict[str, list[str]] = {}
    for a, b in edges:
        succ.setdefault(a, []).append(b)

    def depth(state: str) -> int:
        return 1 + max((depth(n) for n in succ.get(state, [])), default=0)

    return depth(first)
