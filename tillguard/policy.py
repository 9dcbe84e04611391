"""Business rules shared across jobs."""

# "Flagged" refers to the model's prediction. The is_fraud label is used only for training and evaluation.
FLAGGED = "prediction = 1"
LABELLED = "is_fraud IN (0, 1)"
PENDING_CASE = f"{FLAGGED} AND case_status = 'pending'"

# New models flag probabilities above FLAG_THRESHOLD. Above BLOCK_THRESHOLD, a block is proposed.
FLAG_THRESHOLD = 0.35
BLOCK_THRESHOLD = 0.9
HIGH_RISK = f"{FLAGGED} AND fraud_probability > {BLOCK_THRESHOLD}D"

ALERT_SECONDS = 3600
IDLE_SECONDS = 24 * 3600

# Known values of the categorical and status columns. Other values may occur and are passed through.
CHANNELS = ("atm", "web", "mobile")
KYC_TIERS = ("standard", "enhanced", "basic", "premium")
CASE_STATUSES = ("pending", "confirmed", "false_positive", "under_review")
REVIEW_ACTIONS = ("blocked", "alerted", "dismissed")
