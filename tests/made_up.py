"""Synthetic test data. None of the cards, payments, label updates or corrupted lines are real."""

import math
import random
from dataclasses import replace
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from swipewatch.models import experiments
from swipewatch.models.learners import Boosting, Forest

COMPONENTS = [f"v{number}" for number in range(1, 29)]
HEADER = ["Time", *[name.upper() for name in COMPONENTS], "Amount", "Class"]

_MONEY = pa.decimal128(12, 2)
_PAYMENT_FIELDS = {
    "amount": _MONEY,
    "class": pa.int32(),
    **dict.fromkeys(COMPONENTS, pa.float64()),
}
_IDENTITY_FIELDS = {
    "id": pa.int64(),
    "card_id": pa.int64(),
    "time_seconds": pa.float64(),
}

SCHEMAS = {
    "card_transactions": {**_IDENTITY_FIELDS, **_PAYMENT_FIELDS},
    "transaction_feed": {
        **_IDENTITY_FIELDS,
        "arrival_seconds": pa.float64(),
        **_PAYMENT_FIELDS,
    },
    "csv_lines": {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    },
    "model_scores": {
        "txn_id": pa.int64(),
        "model": pa.string(),
        "fraud_prob": pa.float64(),
    },
    "label_updates": {
        "txn_id": pa.int64(),
        "reported_at": pa.timestamp("us", "UTC"),
        "class": pa.int32(),
        "note": pa.string(),
    },
    "cards": {"card_id": pa.int64(), "utc_offset_minutes": pa.int32()},
    "dashboard_requests": {
        "request_id": pa.int64(),
        "model": pa.string(),
        "threshold": pa.decimal128(3, 2),
        "fn_cost": pa.int32(),
        "fp_cost": pa.int32(),
    },
    "model_runs": {
        "model": pa.string(),
        "run_order": pa.int32(),
        "imbalance": pa.string(),
    },
    "saved_model": {
        "feature": pa.string(),
        "center": pa.float64(),
        "spread": pa.float64(),
        "weight": pa.float64(),
    },
}

# The standard experiments with ensembles small enough to fit in seconds.
QUICK_EXPERIMENTS = (
    *experiments.STANDARD_EXPERIMENTS[:4],
    replace(experiments.FOREST, learner=Forest(trees=30)),
    replace(experiments.BOOSTED, learner=Boosting(trees=15)),
)

HOT_CARD_ID = 7
MODELS = [
    "LR_no_handling",
    "LR_SMOTE",
    "RF_class_weight",
    "lr twin, 100%",
    "GBT_class_weight",
]

_BOUNDARY_AMOUNTS = [
    "0",
    "0.01",
    "9.99",
    "10",
    "10.01",
    "99.99",
    "100",
    "100.01",
    "999.99",
    "1000",
    "1000.01",
]
_BOUNDARY_GAPS = [
    0,
    0.1,
    0.3,
    59.9,
    60,
    60.1,
    120,
    1800,
    3599.75,
    3600,
    3600.1,
    3600.3,
    5400,
    21600,
    86400,
    86400.3,
]
_BOUNDARY_SCORES = [
    0,
    0.005,
    0.009999,
    0.01,
    0.05,
    0.145,
    0.285,
    0.45,
    0.459999,
    0.46,
    0.5,
    0.57,
    0.9,
    0.99,
    0.995,
    1,
]
_NOT_FINITE = ["", "NA", "NaN", "inf", "-Infinity", "1e999"]
_INVALID_NUMBERS = [
    *_NOT_FINITE,
    "1d",
    "2f",
    "0x10",
    "1_0",
    "\t3",
    "--1",
    "1e",
    ".",
    '"1,5"',
]
_VALID_NUMBERS = [" 1.5 ", "+2", "-.5", "3.", "1E3", "-2.5e-2", '"4"', '" 5 "', "007"]


def write_table(path: Path, table_name: str, rows: list) -> None:
    """Write dicts or tuples to a single Parquet file using the given table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [
        row if isinstance(row, dict) else dict(zip(SCHEMAS[table_name], row))
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(SCHEMAS[table_name])), path)


def write_tables(data_dir: Path, tables: dict[str, list], parts: int = 3) -> str:
    """Write each table to ``data_dir`` as ``parts`` Parquet files; omitted tables are written empty."""
    for name in SCHEMAS:
        for part in range(parts):
            write_table(
                data_dir / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                tables.get(name, [])[part::parts],
            )
    return str(data_dir)


def make_payment(
    txn_id: int,
    time_seconds: float | None,
    amount="5",
    label: int | None = 0,
    card: int | None = 1,
    **extra_fields,
) -> dict:
    """Build a transaction or feed message record."""
    decimal_amount = None if amount is None else Decimal(amount)
    return {
        "id": txn_id,
        "card_id": card,
        "time_seconds": time_seconds,
        "amount": decimal_amount,
        "class": label,
        **extra_fields,
    }


def make_export_line(header: list[str] = HEADER, **overrides: str) -> str:
    """Build a CSV line for the header from valid defaults and any field overrides."""
    return ",".join(
        {"Time": "1", "Amount": "2.5", "Class": "0", **overrides}.get(name, "0.25")
        for name in header
    )


def to_csv_line_rows(files: dict[str, list[str]]) -> list[tuple]:
    """Convert a mapping of file names to lines into ``csv_lines`` rows."""
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def _generate_payments(
    rng: random.Random, ids: list[int], base_times: list[float]
) -> list[dict]:
    """Generate skewed payments: one card, timestamp and amount each cover a third of rows; most others hit boundaries."""
    rows = []
    for txn_id in ids:
        label = int(rng.random() < 0.15)
        time_seconds = (
            base_times[0]
            if rng.random() < 1 / 3
            else rng.choice(base_times) + rng.choice(_BOUNDARY_GAPS)
        )
        amount = rng.choice(
            ["1", rng.choice(_BOUNDARY_AMOUNTS), f"{rng.lognormvariate(3, 2):.2f}"]
        )
        card_id = (
            HOT_CARD_ID if rng.random() < 1 / 3 else rng.choice([None, *range(1, 12)])
        )
        components = {
            name: (
                None
                if rng.random() < 0.03
                else round(rng.gauss(label * (index % 5), 1), 3)
            )
            for index, name in enumerate(COMPONENTS)
        }
        components |= {
            "v26": 0.1,
            "v27": None if label else components["v27"],
            "v28": None,
        }
        rows.append(
            make_payment(
                txn_id,
                time_seconds,
                amount,
                label,
                card_id,
                **({} if rng.random() < 0.02 else components),
            )
        )
    return rows


def edge_case_transactions(rng: random.Random) -> list[dict]:
    """Generate transactions, including duplicates with new ids and micro-charge bursts across midnight and on multiple days."""
    rows = _generate_payments(
        rng,
        rng.sample(range(-50, 5000), 700),
        [90_000.0, 0.0, 0.3, 82_800.0, 245_700.0, 400_000.1],
    )
    original = next(
        row for row in rows if row["class"] == 1 and row["time_seconds"] == 90_000
    )
    rows += [{**original, "id": 6000 + offset} for offset in range(9)]
    rows += [
        make_payment(7000 + step, 86_100.0 + 60 * step, "0.5", card=20)
        for step in range(12)
    ]
    rows += [
        make_payment(7100 + step, 491_400.0 + 60 * step, "0", card=21)
        for step in range(5)
    ]
    return rows + [make_payment(2**62, 700_000.0, "9999999999.99", card=22)]


def edge_case_feed(rng: random.Random, existing_ids: list[int]) -> list[dict]:
    """Generate late, invalid and duplicate messages, updates to existing ids, and many redeliveries of one message."""
    rows = _generate_payments(
        rng,
        [*range(10_000, 10_300), *rng.sample(existing_ids, 30)],
        [800_000.0, 803_600.0, 886_400.3],
    )
    invalid_fields = [
        ("time_seconds", value) for value in (None, math.nan, math.inf, -1.0)
    ]
    invalid_fields += [
        ("amount", None),
        ("amount", Decimal("-0.01")),
        ("amount", Decimal(-5)),
        ("class", None),
        ("class", 2),
    ]
    for row in rows:
        row["arrival_seconds"] = row["time_seconds"] + rng.choice(
            [0, 0, 5, 3600, 3600.25, 200_000]
        )
        row.update(rng.sample(invalid_fields, rng.choice([0] * 12 + [1, 2])))
    rows += rng.sample(rows, 30) + rows[:1] * 150
    rng.shuffle(rows)
    return rows


def edge_case_exports() -> dict[str, list[str]]:
    """Return CSV exports with varying column layouts and deliberately corrupted lines, keyed by file name."""
    header = ",".join(HEADER)
    shuffled = ["Memo", *reversed(HEADER), "Extra"]
    memo = '"a, ""quoted"", ' + "très long, " * 500 + '"'
    quoted_header = ",".join(f'"{name}"' for name in HEADER)
    shuffled_header = ",".join(shuffled)
    truncated_line = make_export_line()[:30]
    return {
        "plain.csv": [
            header,
            *[
                make_export_line(Time=str(index * 4000.5), Class=str(index % 2))
                for index in range(90)
            ],
        ],
        "quoted.csv": [
            quoted_header,
            make_export_line(Class='"1"'),
            "",
            make_export_line(Class="1.0"),
        ],
        "shuffled.csv": [
            shuffled_header,
            make_export_line(shuffled, Memo=memo),
            make_export_line(shuffled, Memo="#1") + ",x,y",
        ],
        "odd components.csv": [
            header,
            *[make_export_line(V3=text) for text in _INVALID_NUMBERS + _VALID_NUMBERS],
        ],
        "odd amounts.csv": [
            header,
            *[
                make_export_line(Amount=text)
                for text in _INVALID_NUMBERS + _VALID_NUMBERS
            ],
        ],
        "broken.csv": [
            header,
            truncated_line,
            header,
            " ",
            ",,,",
            make_export_line(Time="-1"),
            make_export_line(Class="0.5"),
        ],
        "wrong case.csv": [
            header.replace("Amount", "amount").replace("Time", " Time"),
            make_export_line(),
        ],
        "header only.csv": [header],
        "no header.csv": ["", make_export_line()],
        "ünïcode.csv": [
            header,
            make_export_line(Time="-0", Amount="0"),
            make_export_line(),
            make_export_line(),
        ],
    }


def edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate every input table with as many edge cases as its constraints allow."""
    rng = random.Random(seed)
    transactions = edge_case_transactions(rng)
    ids = [row["id"] for row in transactions]

    def sample_score(row: dict) -> float | None:
        correlated = round(min(1.0, rng.random() * 0.7 + 0.4 * row["class"]), 6)
        return (
            None
            if rng.random() < 0.03
            else rng.choice([0.0, rng.choice(_BOUNDARY_SCORES), correlated, correlated])
        )

    scores = [
        (row["id"], model, sample_score(row))
        for model in MODELS[:3]
        for row in rng.sample(transactions, 333)
    ]
    scores += [
        (txn_id, MODELS[3], prob)
        for txn_id, model, prob in scores
        if model == MODELS[2]
    ]
    scores += [
        (row["id"], MODELS[4], 0.001) for row in transactions[:40] if row["class"] == 0
    ]
    scores += [(99_999, MODELS[0], 0.5), *rng.sample(scores, 40), *scores[:1] * 500]

    start_date = datetime(2024, 3, 1, tzinfo=timezone.utc)
    update_ids = [ids[0]] * 20 + ids[:40] + [99_999]
    label_updates = [
        (
            rng.choice(update_ids),
            start_date + timedelta(days=rng.randrange(3)),
            rng.choice([0, 1, 0, 1, None, 2]),
            "ü",
        )
        for _ in range(150)
    ]
    requests = [
        (
            request_id,
            rng.choice([*MODELS, None, None, "", "LR_SMOTE ", "rf_class_weight"]),
            None if request_id % 100 == 0 else Decimal(request_id % 100) / 100,
            rng.choice([None, None, 1, 500, 2**31 - 1]),
            rng.choice([None, None, 1, 2**31 - 1]),
        )
        for request_id in range(400)
    ]
    features = [
        *COMPONENTS[1:],
        "amount_log",
        "is_night",
        "is_business_hours",
        "intercept",
        "retired_input",
    ]
    return {
        "card_transactions": transactions,
        "transaction_feed": edge_case_feed(rng, ids),
        "csv_lines": to_csv_line_rows(edge_case_exports()),
        "model_scores": scores,
        "label_updates": label_updates,
        "cards": [
            (1, None),
            (2, -720),
            (3, 345),
            (4, -210),
            (5, 840),
            (HOT_CARD_ID, -30),
            (500, 60),
        ],
        "dashboard_requests": requests,
        "model_runs": [
            (model, order, "smote" if order else "none")
            for order, model in enumerate([*MODELS, "unused"])
        ],
        "saved_model": [
            (name, rng.gauss(0, 0.2), rng.uniform(0.5, 2), rng.gauss(0, 0.4))
            for name in features
        ],
    }


def single_row_tables() -> dict[str, list]:
    """Return input tables with one record each and no fraudulent transactions."""
    return {
        "card_transactions": [make_payment(1, 0.0, "0", v1=1.0)],
        "transaction_feed": [make_payment(2, 200_000.0, arrival_seconds=200_000.0)],
        "csv_lines": to_csv_line_rows(
            {"only.csv": [",".join(HEADER), make_export_line()]}
        ),
        "model_scores": [(1, "RF_class_weight", 1.0)],
        "label_updates": [(1, datetime(2024, 3, 1, tzinfo=timezone.utc), None, None)],
        "cards": [(1, -60)],
        "dashboard_requests": [(1, None, None, None, None)],
        "model_runs": [("RF_class_weight", 1, "class_weight")],
        "saved_model": [("intercept", 0.0, 1.0, 0.0)],
    }
