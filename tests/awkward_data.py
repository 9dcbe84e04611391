"""Small edge-case tables for query tests. All names, addresses and malformed strings are synthetic.

The data is skewed: one customer, transaction id, timestamp and score each cover about a third of a table. Timestamps
lie on an hourly grid spanning a daylight-saving transition, so intervals fall exactly on rule boundaries.
"""

import json
import random
from datetime import timedelta, timezone

from tests.support import at, write_table
from tillguard.plans.inputs import TABLES
from tillguard.schemas import DATASET_SCHEMA, PAYLOAD_SCHEMA

NAMES = [
    "Ana",
    "",
    " padded ",
    'quote " comma,',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "back\\",
    "Зоя 😀",
    "#100%s",
]
EDGE_CASE_AMOUNTS = [0.0, -25.5, 2.675, 0.125, 1000.0, 3000.0, 1234567.89]
EXTREME_TIMESTAMPS = ["1601-01-01T00:07:00", "9999-12-31T20:00:00"]
MALFORMED_TIMESTAMPS = [
    "",
    "n/a",
    "2025-02-30T10:00:00",
    "0000-00-00 00:00:00",
    "17/01/2025 09:41",
    "2025",
    "now",
]
MALFORMED_MESSAGES = [
    None,
    "",
    "null",
    "42",
    "[1, 2]",
    "{}",
    '{"transaction_id": ""}',
    '{"transaction_id": "t1"} x',
]

NON_NULLABLE_COLUMNS = {
    *(
        "line_id",
        "file_name",
        "line",
        "message_offset",
        "shard",
        "received_at",
        "record_id",
        "inserted_at",
    ),
    *(
        "decision_id",
        "decided_at",
        "notice_id",
        "created_at",
        "run_id",
        "version",
        "saved_at",
    ),
}


class DataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.06 else value

    def one_of(self, *values):
        return self.maybe(self.choice(values))

    def skewed(self, hot_value, other_value):
        return hot_value if self.random() < 1 / 3 else other_value

    def instant(self):
        return self.skewed(
            at(hours=72),
            at(hours=self.randrange(120), microseconds=self.choice([0, 0, 1, -1])),
        )

    def transaction_id(self):
        return self.maybe(self.skewed("hot", f"t{self.randrange(500)}"))

    def time_text(self):
        ts = self.instant()
        naive_ts = ts.replace(tzinfo=None)
        offset_ts = ts.astimezone(timezone(timedelta(minutes=330)))
        valid_timestamps = [
            naive_ts.isoformat(),
            f" {naive_ts} ",
            f"{naive_ts.isoformat()}Z",
            offset_ts.isoformat(),
        ]
        return self.one_of(
            *valid_timestamps * 3,
            self.choice(MALFORMED_TIMESTAMPS + EXTREME_TIMESTAMPS),
        )

    def payment(self):
        risk = self.random()
        return {
            "transaction_id": self.transaction_id(),
            "customer_id": self.maybe(
                self.skewed("whale", self.choice(["unknown", "", *map(str, range(40))]))
            ),
            "username": self.one_of(*NAMES),
            "email": self.one_of("a@mail.example", ""),
            "timestamp": self.time_text(),
            "channel": self.one_of(
                "web", "web", "mobile", "atm", "WEB", "web ", "unknown"
            ),
            "ip_country": self.one_of("us", "us", "de", " FR", "usa", "é", "😀", "Ａ"),
            "kyc_tier": self.one_of("standard", "basic", "Basic", ""),
            "amount_src": self.one_of(*EDGE_CASE_AMOUNTS, *[round(90 * risk, 2)] * 30),
            "ip_risk_score": self.one_of(0.5, risk, risk),
            "account_age_days": self.maybe(self.randrange(900)),
            "device_trust_score": self.one_of(0.0, 0.3, -0.1, self.random()),
            "chargeback_history_count": self.one_of(0, 0, 1, 2),
            "risk_score_internal": self.one_of(0.4, 0.6, risk),
            "txn_velocity_1h": self.one_of(0, 0, 2, 3, 4, 5),
            "txn_velocity_24h": self.one_of(1, 14, 15),
            "corridor_risk": self.one_of(0.0, 0.5, 0.51),
            "new_device": self.one_of("TRUE", "true", "False", " TRUE", "1"),
            "location_mismatch": self.one_of("True", "FALSE", "yes"),
            "is_fraud": self.one_of(
                -1, 2, *[int(risk + self.gauss(0, 0.2) > 0.85)] * 18
            ),
        }

    def dataset_row(self, index):
        row = self.payment()
        customer_index = self.randrange(150)
        amount = self.one_of(
            "1,250.00",
            "$5",
            "NaN",
            "1e999",
            "5d",
            " 1e2 ",
            ".5",
            *[str(row["amount_src"])] * 20,
        )
        return row | {
            "transaction_id": self.choice(
                [row["transaction_id"], f"d{index}", f"d{index}"]
            ),
            "customer_id": self.maybe(self.skewed("whale", f"c{customer_index}")),
            "amount_src": amount,
            "corridor_risk": self.one_of(
                float("nan"), float("inf"), *[row["corridor_risk"]] * 8
            ),
            # Consecutive customers share a device, creating long chains of linked customers.
            "device_id": self.one_of(
                "",
                "public",
                "public",
                f"x{customer_index}",
                f"x{customer_index + 1}",
                f"x{customer_index + 1}",
            ),
            "ip_address": self.one_of(
                "", f"x{customer_index + 200}", f"x{customer_index}"
            ),
        }

    def dataset_line(self, index):
        row = self.dataset_row(index) | {
            "device_id": self.choice(['"a, ""b"""', "c\\", '""', " d ", '"open'])
        }
        fields = [
            "" if row[name] is None else str(row[name]) for name in DATASET_SCHEMA
        ]
        fields[12] = self.choice([" +7 ", "2.5", "2147483648", "-2147483648", '"3"'])
        line = self.choice(
            [
                "",
                ",".join(DATASET_SCHEMA),
                ",".join(fields[:-1]),
                ",".join(fields) + ",",
                *[",".join(fields)] * 9,
            ]
        )
        return {"line_id": index, "file_name": f"{index // 40}.csv", "line": line}

    def record(self, index):
        payload = self.payment() | {
            "ingestion_time": 1.5,
            "extra": {"transaction_id": "nested"},
        }
        payload[self.choice(list(PAYLOAD_SCHEMA)[1:])] = self.choice(
            [True, 0.0, "7", 2**31, 3]
        )
        del payload[self.choice(list(payload))]
        payload_json = json.dumps(payload)
        return {
            "message_offset": index + index // 50 * 7,
            "shard": self.choice([0, 0, 0, 1, 2]),
            "received_at": self.instant(),
            "message_value": self.choice(
                [
                    self.choice(MALFORMED_MESSAGES),
                    payload_json[:-1],
                    *[payload_json] * 12,
                ]
            ),
        }

    def stored_row(self, index):
        row = self.payment()
        score = self.skewed(
            0.35,
            self.one_of(
                -1.0, 87.5, 0.3, 0.7, 0.9, 1.0, 1.005, 0.00005, *[self.random()] * 12
            ),
        )
        return row | {
            "record_id": index * 7919 % 1201 - 100,
            "new_device_flag": self.one_of(0, 0, 1),
            "location_mismatch_flag": self.one_of(0, 0, 1),
            "prediction": self.one_of(0.0, 1.0),
            "fraud_probability": score,
            "action": self.one_of(
                "allowed",
                "allowed",
                "allowed",
                "pending_review",
                "blocked",
                "alerted",
                "dismissed",
            ),
            "case_status": self.one_of(
                "pending", "confirmed", "false_positive", "under_review", "Pending"
            ),
            "reviewed_by": self.one_of("kim", "kim", "Kim", None),
            "reviewed_at": self.one_of(self.instant(), None),
            "processed_at": self.maybe(self.instant()),
            "inserted_at": self.instant(),
        }

    def decision(self, decision_id):
        return {
            "decision_id": decision_id,
            "transaction_id": self.transaction_id(),
            "decision": self.one_of(
                "block", "alert", "dismiss", "BLOCK", *["set_status"] * 4
            ),
            "new_status": self.one_of("under_review", "pending", "", None),
            "reviewer": self.one_of("kim", "lee"),
            "decided_at": self.instant(),
        }

    def notice(self, notice_id):
        return {
            "notice_id": notice_id,
            "kind": self.one_of("block", "alert"),
            "recipient": self.one_of("a@mail.example", ""),
            "username": self.one_of(*NAMES),
            "subject": self.one_of("notice_id", '"'),
            "body": self.one_of("\n".join(NAMES), "\n\n", "long " * 5000, '\\"', "\r"),
            "transaction_id": self.transaction_id(),
            "amount": self.one_of(1e-7, 0.1 + 0.2, 1e21),
            "action": self.one_of("blocked", "pending_review"),
            "created_at": self.instant(),
        }

    def model(self, version, hours):
        return {
            "version": version,
            "saved_at": at(hours=hours),
            "threshold": self.choice([0.35, 0.5]),
            "intercept": -0.5,
            "means": [self.random() for _ in range(16)],
            "stds": [
                500.0,
                0.3,
                400.0,
                0.0,
                0.0,
                *[self.uniform(0.5, 5) for _ in range(11)],
            ],
            "weights": [self.uniform(-0.6, 1) for _ in range(16)],
            "channel_labels": self.sample(["web", "mobile", "atm"], 3),
            "ip_country_labels": ["us", "é"],
            "kyc_tier_labels": [],
        }

    def run(self, run_id):
        metrics = dict.fromkeys(
            ("accuracy", "weighted_precision", "weighted_recall"), self.random()
        )
        return {
            "run_id": run_id,
            "version": run_id % 4,
            "saved_at": at(days=run_id % 2),
            **metrics,
        }

    def with_copies(self, rows):
        return (
            rows + self.choices(rows, k=len(rows) // 10) + [rows[3]] * (len(rows) // 5)
        )


def generate_edge_case_tables(seed=0):
    generator = DataGenerator(seed)
    tables = {
        "training_transactions": generator.with_copies(
            [generator.dataset_row(i) for i in range(900)]
        ),
        "dataset_lines": [generator.dataset_line(i) for i in range(150)],
        "wallet_messages": generator.with_copies(
            [generator.record(i) for i in range(600)]
        ),
        "scored_transactions": [generator.stored_row(i) for i in range(1200)],
        "review_decisions": generator.with_copies(
            [generator.decision(i) for i in range(500)]
        ),
        "notification_log": [generator.notice(i) for i in range(200)],
        "saved_models": [
            generator.model(9, 24),
            generator.model(2, 24),
            generator.model(5, 72),
            generator.model(4, 100),
        ],
        "model_metrics": [generator.run(i) for i in range(9)],
    }
    for rows in tables.values():
        generator.shuffle(rows)
    return tables


def write_edge_case_tables(output_dir, seed=0):
    """Write each table as a directory of three Parquet files."""
    for name, rows in generate_edge_case_tables(seed).items():
        for part in range(3):
            write_table(
                output_dir / f"{name}.parquet" / f"{part}.parquet",
                TABLES[name],
                rows[part::3],
            )
    return str(output_dir)


def write_minimal_tables(output_dir, length):
    """Write all saved models, plus up to ``length`` rows of every other table with only non-nullable columns set."""
    for name, rows in generate_edge_case_tables().items():
        minimal_rows = [
            {column: row[column] for column in row.keys() & NON_NULLABLE_COLUMNS}
            for row in rows[:length]
        ]
        write_table(
            output_dir / f"{name}.parquet",
            TABLES[name],
            rows if name == "saved_models" else minimal_rows,
        )
    return str(output_dir)


def write_three_month_dataset(output_dir):
    """Write edge-case training transactions spanning three months."""
    generator = DataGenerator(1)
    rows = [generator.dataset_row(i) for i in range(4000)]
    for row in rows:
        row["timestamp"] = generator.one_of(
            *[at(hours=generator.randrange(80 * 24)).isoformat()] * 9, "n/a"
        )
    write_table(
        output_dir / "training_transactions.parquet",
        TABLES["training_transactions"],
        rows + rows[:200],
    )
    return str(output_dir)
