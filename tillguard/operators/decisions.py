"""Apply analyst decisions to the review state of cases and build the audit trail."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillguard.functions.expressions import with_columns, aliased_columns
from tillguard.operators.ordered import (
    OrderedGroups,
    next_value,
    last_before,
    sum_before,
)
from tillguard.operators.search import first_stored
from tillguard.schemas import DECISIONS_SCHEMA
from tillguard.sources.scratch import stage

# Maps each verdict to the (status, action) it sets. set_status supplies its own status and no action.
VERDICTS = {
    "block": ("confirmed", "blocked"),
    "alert": ("confirmed", "alerted"),
    "dismiss": ("false_positive", "dismissed"),
}

_NEW_STATUS_EXPR = "CASE decision {} WHEN 'set_status' THEN new_status END".format(
    " ".join(
        f"WHEN '{verdict}' THEN '{status}'" for verdict, (status, _) in VERDICTS.items()
    )
)
_NEW_ACTION_EXPR = "CASE decision {} END".format(
    " ".join(
        f"WHEN '{verdict}' THEN '{action}'" for verdict, (_, action) in VERDICTS.items()
    )
)
_REJECT_REASON_EXPR = f"""CASE
    WHEN decision = 'set_status' AND new_status IS NULL THEN 'missing_status'
    WHEN {_NEW_STATUS_EXPR} IS NULL THEN 'unknown_decision'
    WHEN transaction_id IS NULL THEN 'missing_id'
END"""

# Order-independent aggregates that reduce a payment's decisions to their net effect.
# The action is tracked separately from the status because not every decision sets one.
NET_EFFECT_AGGS = {
    "last_decision": """max(if(
        status_set IS NULL, NULL, struct(decided_at, decision_id, status_set, decided_by)))""",
    "last_verdict": "max(if(action_set IS NULL, NULL, struct(decided_at, decision_id, action_set)))",
}


def valid_decisions(decisions: DataFrame) -> DataFrame:
    """Return the valid decisions with the status and action each one sets. Supports batch and streaming."""
    return decisions.filter(f"{_REJECT_REASON_EXPR} IS NULL").selectExpr(
        "transaction_id",
        "decision_id",
        "decision",
        "decided_at",
        "coalesce(reviewer, 'analyst') AS decided_by",
        f"{_NEW_STATUS_EXPR} AS status_set",
        f"{_NEW_ACTION_EXPR} AS action_set",
    )


def net_effects(stored: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the ``record_id`` and net decision effect for each stored payment with valid decisions."""
    effects = (
        valid_decisions(decisions)
        .groupBy("transaction_id")
        .agg(*aliased_columns(**NET_EFFECT_AGGS))
    )
    return effects.join(first_stored(stored, effects).drop("matches"), "transaction_id")


def with_review_state(payments: DataFrame) -> DataFrame:
    """Update each row's review state from its ``NET_EFFECT_AGGS`` columns, then drop those columns."""
    return with_columns(
        payments,
        action="coalesce(last_verdict.action_set, action)",
        case_status="coalesce(last_decision.status_set, case_status)",
        reviewed_by="coalesce(last_decision.decided_by, reviewed_by)",
        reviewed_at="coalesce(last_decision.decided_at, reviewed_at)",
    ).drop(*NET_EFFECT_AGGS)


def apply_effects(stored: DataFrame, effects: DataFrame) -> DataFrame:
    """Return all stored payments with the output of ``net_effects`` applied."""
    return with_review_state(
        stored.join(effects.drop("transaction_id"), "record_id", "left")
    )


def get_changed_rows(stored: DataFrame, effects: DataFrame) -> DataFrame:
    """Apply the output of ``net_effects`` and return only the rows whose review state changes."""
    state_expr = "struct(action, case_status, reviewed_by, reviewed_at)"
    affected = with_columns(
        stored.join(effects.drop("transaction_id"), "record_id"), earlier=state_expr
    )
    return (
        with_review_state(affected)
        .filter(f"NOT earlier <=> {state_expr}")
        .drop("earlier")
    )


def get_unapplied_decisions(decisions: DataFrame, effects: DataFrame) -> DataFrame:
    """Return the distinct invalid or unmatched decisions, each with its ``reject_reason``."""
    validated = with_columns(decisions, reject_reason=_REJECT_REASON_EXPR)
    unmatched = validated.filter("reject_reason IS NULL").join(
        effects, "transaction_id", "left_anti"
    )
    return (
        validated.filter("reject_reason IS NOT NULL")
        .unionByName(with_columns(unmatched, reject_reason="'unknown_transaction'"))
        .selectExpr(*DECISIONS_SCHEMA, "reject_reason")
        .distinct()
    )


def audit_trail(
    stored: DataFrame, decisions: DataFrame, detail_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per applied decision, with the case's state before and after it.

    The stored payment is the first event of its case, and its state and ``detail_cols`` are
    forward-filled to later events. This avoids a join on the transaction id, so a case with very
    many decisions is split into slices like any other skewed group.
    """
    valid = valid_decisions(decisions)
    payment_cols = ("case_status", "action", *detail_cols)
    initial_events = first_stored(
        stored, valid.select("transaction_id").distinct(), payment_cols
    ).selectExpr(
        "transaction_id", f"struct(record_id, {', '.join(payment_cols)}) AS opening"
    )
    events = stage(
        valid.distinct().unionByName(initial_events, allowMissingColumns=True)
    )
    # The initial event has a null timestamp, so it sorts first.
    ordered_events = OrderedGroups(
        events, ["transaction_id"], ["unix_micros(decided_at)", "decision_id"]
    )
    trail = ordered_events.scan(
        ordinal=sum_before("1"),
        payment=last_before("opening"),
        earlier_status=last_before("status_set"),
        earlier_action=last_before("action_set"),
        valid_to=next_value("decided_at"),
    )
    return trail.filter("payment IS NOT NULL").selectExpr(
        "decision_id",
        "payment.record_id AS record_id",
        "ordinal",
        "coalesce(earlier_status, payment.case_status) AS status_before",
        "status_set AS status_after",
        "coalesce(earlier_action, payment.action) AS action_before",
        "coalesce(action_set, earlier_action, payment.action) AS action_after",
        "decided_by AS reviewed_by",
        "decided_at AS valid_from",
        "valid_to",
        "transaction_id",
        "decision",
        *(f"payment.{name} AS {name}" for name in detail_cols),
    )
