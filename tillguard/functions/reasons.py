"""Reason code rules that explain to an analyst why a payment looks suspicious."""

from typing import NamedTuple

from tillguard.functions.display import format_fixed_point, format_currency

MAX_DISPLAYED_REASONS = 4


class Reason(NamedTuple):
    """A reason code with its SQL condition, message template and optional value for the %s placeholder."""

    code: str
    condition: str
    wording: str
    value: str | None = None

    @property
    def sentence(self) -> str:
        if self.value is None:
            return f"'{self.wording}'"
        return f"format_string('{self.wording}', {self.value})"


# Review rules and their thresholds, in display order.
REASONS = (
    Reason(
        "model_confidence",
        "fraud_probability > 0.7D",
        "The model is %s%% sure",
        format_fixed_point("100 * fraud_probability", 1),
    ),
    Reason(
        "amount_very_high",
        "amount_src > 3000",
        "%s is a very large sum",
        format_currency("amount_src"),
    ),
    Reason(
        "amount_high",
        "amount_src > 1000 AND amount_src <= 3000",
        "%s is a large sum",
        format_currency("amount_src"),
    ),
    Reason(
        "risk_high",
        "risk_score_internal > 0.6D",
        "In-house risk is high at %s",
        format_fixed_point("risk_score_internal", 2),
    ),
    Reason(
        "risk_elevated",
        "risk_score_internal > 0.4D AND risk_score_internal <= 0.6D",
        "In-house risk is raised at %s",
        format_fixed_point("risk_score_internal", 2),
    ),
    Reason(
        "ip_risk",
        "ip_risk_score > 0.5D",
        "The address has risk %s",
        format_fixed_point("ip_risk_score", 2),
    ),
    # Exclude 0 because missing trust scores are stored as 0.
    Reason(
        "device_untrusted",
        "device_trust_score < 0.3D AND device_trust_score != 0",
        "Device trust is only %s",
        format_fixed_point("device_trust_score", 2),
    ),
    Reason("new_device", "new_device_flag != 0", "First payment from this device"),
    Reason(
        "location_mismatch", "location_mismatch_flag != 0", "Made from an unusual place"
    ),
    Reason(
        "velocity_1h_high",
        "txn_velocity_1h >= 5",
        "A burst of %s payments in an hour",
        "try_cast(txn_velocity_1h AS bigint)",
    ),
    Reason(
        "velocity_1h_elevated",
        "txn_velocity_1h >= 3 AND txn_velocity_1h < 5",
        "%s payments in an hour",
        "try_cast(txn_velocity_1h AS bigint)",
    ),
    Reason(
        "velocity_24h",
        "txn_velocity_24h >= 15",
        "%s payments in a day",
        "try_cast(txn_velocity_24h AS bigint)",
    ),
    Reason(
        "chargebacks",
        "chargeback_history_count >= 2",
        "%s earlier chargebacks",
        "try_cast(chargeback_history_count AS bigint)",
    ),
    Reason(
        "corridor_risk",
        "corridor_risk > 0.5D",
        "The corridor has risk %s",
        format_fixed_point("corridor_risk", 2),
    ),
)
FALLBACK_REASON = Reason(
    "combined_signals", "true", "No single signal stands out, but they add up"
)


def _build_triggered_array(values: list[str], fallback: str) -> str:
    elements = ", ".join(
        f"if({reason.condition}, {value}, NULL)"
        for reason, value in zip(REASONS, values)
    )
    any_triggered = " OR ".join(f"({reason.condition})" for reason in REASONS)
    return f"if({any_triggered}, array_compact(array({elements})), array({fallback}))"


def _format_reasons(reasons_array: str) -> str:
    return f"array_join(slice({reasons_array}, 1, {MAX_DISPLAYED_REASONS}), '; ')"


def triggered_reason_codes() -> str:
    """Return an array of all triggered reason codes, or only the fallback code if no rule matches."""
    return _build_triggered_array(
        [f"'{reason.code}'" for reason in REASONS], f"'{FALLBACK_REASON.code}'"
    )


def reason_codes() -> str:
    """Return the displayed reason codes as a semicolon-separated string."""
    return _format_reasons(triggered_reason_codes())


def reason_text() -> str:
    """Return the displayed reason messages, with values filled in, as a semicolon-separated string."""
    return _format_reasons(
        _build_triggered_array(
            [reason.sentence for reason in REASONS], FALLBACK_REASON.sentence
        )
    )
