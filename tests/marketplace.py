"""Synthetic marketplace test data. All accounts, addresses and malformed lines are fictional."""

import datetime
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from gavelwatch.config import FEATURES
from gavelwatch.models import attention, autoencoder
from gavelwatch.sources.schemas import TABLE_COLUMNS

START_TIME_MS = 1_700_000_000_000

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<STRING>": pa.list_(pa.string()),
    "ARRAY<INT>": pa.list_(pa.int32()),
    "ARRAY<FLOAT>": pa.list_(pa.float32()),
}

# Easily confused strings: null placeholders, case and whitespace variants, NFC and NFD forms of an
# accent, and two characters that sort differently by code point than by UTF-16 code unit.
_EDGE_CASE_STRINGS = [
    None,
    None,
    "",
    " ",
    "nan",
    "unknown",
    "NaN",
    "na",
    "café",
    "café",
    "～",
    "\U0001f600",
    'a,"b',
]


def make_initial_tensors(shapes, seed):
    """Initialise weights and biases for the given weight shapes. A 1-D shape denotes a layer norm."""
    rng, tensors = np.random.default_rng(seed), {}
    for layer, shape in shapes.items():
        if len(shape) == 1:
            weight, bias = np.ones(shape), np.zeros(shape)
        else:
            bound = shape[1] ** -0.5
            weight = rng.uniform(-bound, bound, shape)
            bias = rng.uniform(-bound, bound, shape[0])
        tensors |= {
            f"{layer}.weight": weight.astype(np.float32),
            f"{layer}.bias": bias.astype(np.float32),
        }
    return tensors


def write_table(path, table_name, rows):
    """Write rows (tuples or dicts) to a Parquet file using the declared schema of ``table_name``."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[sql_type])
            for name, sql_type in TABLE_COLUMNS[table_name].items()
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder, **tables):
    """Write tables to a data directory. Larger tables are split across files so that multiple tasks read them."""
    for table_name, rows in tables.items():
        num_files = 3 if len(rows) > 50 else 1
        for part in range(num_files):
            write_table(
                Path(folder) / f"{table_name}.parquet" / f"part-{part}.parquet",
                table_name,
                rows[part::num_files],
            )
    return str(folder)


def make_bid(bid_id, bidder_id, time, **overrides):
    """Build a bid record with default values for unspecified columns."""
    defaults = {
        "auction": "a1",
        "merchandise": "books",
        "device": "d1",
        "country": "us",
        "ip": None,
        "url": None,
    }
    return {
        "bid_id": bid_id,
        "bidder_id": bidder_id,
        "time": time,
        **defaults,
        **overrides,
    }


def make_label(bidder_id, outcome):
    return {"bidder_id": bidder_id, "outcome": outcome}


def make_edge_case_tables():
    """Build all input tables with skewed keys, duplicates, ties, nulls and boundary cases."""
    rng = random.Random(7)
    bid_counts = {
        "hot": 1500,
        "b499": 499,
        "b500": 500,
        "b501": 501,
        "": 3,
        "\U0001f600": 1,
        "～": 2,
    }
    bid_counts |= {f"u{i}": rng.choice([1, 1, 2, 5, 12, 30]) for i in range(40)}
    bids = _generate_bids(rng, bid_counts, first_id=1)
    bids += [
        make_bid(
            90_000 + i, f"link{i // 2}", START_TIME_MS + i, ip=f"chain{(i + 1) // 2}"
        )
        for i in range(40)
    ]
    bids += [make_bid(91_000 + i, f"twin{i}", START_TIME_MS) for i in range(8)]
    bids += [
        {**row, "bid_id": row["bid_id"] + 100_000}
        for row in rng.sample(bids[:1500], 20)
    ]
    bids += (
        rng.sample([row for row in bids if not row["bidder_id"].startswith("b")], 60)
        + [bids[700]] * 400
    )
    rng.shuffle(bids)

    new_bids = _generate_bids(
        rng,
        {"hot": 40, "b499": 5, "b500": 5, "u1": 3, "u30": 4, "silent": 2, "fresh": 6},
        200_000,
    )
    new_bids += [
        make_bid(210_000, "b501", START_TIME_MS + 10**10, device="late only"),
        make_bid(210_001, "u2", 5, auction="a0 new"),
    ]
    new_bids += new_bids[:5] + bids[:10]
    rng.shuffle(new_bids)

    labelled_ids = [*list(bid_counts)[:36], "link3", "link9", "silent", "absent"]
    labels = [
        make_label(bidder_id, 1.0 if i % 4 == 1 else 0.0)
        for i, bidder_id in enumerate(labelled_ids)
    ]
    labels += [make_label(f"twin{i}", 1.0) for i in range(8)] + [
        make_label("u30", None),
        make_label("u31", None),
    ]
    labels += labels[:3] + [labels[5]] * 25

    roster = [
        "hot",
        "b500",
        "u1",
        "u30",
        "u31",
        "u35",
        "u39",
        "",
        "fresh",
        "nobody",
        "nobody",
    ] + ["u36"] * 40
    return {
        "bids": bids,
        "new_bids": new_bids,
        "bidder_labels": labels,
        "score_roster": [{"bidder_id": bidder_id} for bidder_id in roster],
        "label_updates": _generate_label_updates(
            rng, [*labelled_ids[:8], "u30", "stranger", "outsider"]
        ),
        "csv_lines": [
            (file_name, line_number, feed, line)
            for file_name, (feed, lines) in make_csv_files().items()
            for line_number, line in enumerate(lines, start=1)
        ],
        **_runs(rng, [*labelled_ids, "u30", "u39", "nobody"]),
        **make_checkpoint_tables(),
    }


def make_csv_files():
    """Return a mapping of raw CSV file name to ``(feed, lines)``."""
    long_url = '"' + 'x,""' * 3000 + '"'
    return {
        "plain.csv": (
            "bids",
            [
                "bid_id,bidder_id,auction,merchandise,device,time,country,ip,url",
                "1,u1,a1,books,d1,100,na,10.0.0.1,r1",
                "1,u1,a1,books,d1,100,na,10.0.0.1,r1",
                '2,"u,2","say ""hi""", spaced ,"NA",-5,N/A,"",back\\',
                f"3,u3,a1,None,nan,007,null,NULL,{long_url}",
                "4,u4,a1,books,d1,100",
                "",
                " ",
                "bid_id,bidder_id,auction,merchandise,device,time,country,ip,url",
                "5,u5,a1,books,d1,100,us,ip,url,",
                "6,NA,a1,books,d1,100",
                "9223372036854775807,u7,,,,1",
                "9223372036854775808,u7,,,,1",
                "8,u8,,,,1.0",
                "+9,u9,,,,1",
                " 10,u10,,,,1",
                "1e3,u11,,,,1",
                '"12",u12,"""","""NA""",\U0001f600,"1"',
            ],
        ),
        "shuffled.csv": (
            "bids",
            [
                'time,"remark, quoted","bidder_id",bid_id',
                '7,"a,b",u1,20',
                "8,,u2",
                "9,x,u3,21,x",
            ],
        ),
        "header_only.csv": ("bids", ["bid_id,bidder_id,time"]),
        "no_ids.csv": ("bids", ["bidder_id,time", "u1,5"]),
        "large.csv": (
            "bids",
            ["bid_id,time,bidder_id", *(f"{n},{n},u{n % 7}" for n in range(300))],
        ),
        "labels.csv": (
            "labels",
            [
                "outcome,bidder_id,address",
                "1,u1,x",
                "0.0,u2",
                "NA,u3,",
                "2,u4,x",
                "1.00,u5,x",
                "1,,x",
                "",
                "0,u6,x,y",
            ],
        ),
        "unlabelled.csv": ("labels", ["bidder_id", "u7", "bidder_id"]),
        "roster.csv": (
            "roster",
            [
                "bidder_id,outcome",
                "u1,maybe",
                "u1,1",
                "bidder_id,outcome",
                "None,1",
                " ",
            ],
        ),
    }


def make_checkpoint_tables():
    """Build checkpoint tables for both models, with random weights large enough to make attention far from uniform."""
    rng = np.random.default_rng(3)
    shapes = {
        "classifier": attention.LAYER_SHAPES,
        "autoencoder": autoencoder.layer_shapes(500),
    }
    return {
        "checkpoints": [
            ("classifier", 0.4, 8, 500, FEATURES),
            ("autoencoder", 0.7, 8, 500, FEATURES),
        ],
        "checkpoint_tensors": [
            (
                name,
                model_type,
                tensor.shape,
                (tensor * rng.uniform(1, 2, tensor.shape)).astype(np.float32).ravel(),
            )
            for model_type in shapes
            for name, tensor in make_initial_tensors(shapes[model_type], seed=5).items()
        ],
    }


def _generate_bids(rng, bid_counts, first_id):
    rows = []
    for bidder_id, bid_count in bid_counts.items():
        time = START_TIME_MS + rng.randrange(10**8)
        for _ in range(bid_count):
            time += rng.choice(
                [0, 0, 1, 300, 7_000, 29_999, 30_000, 59_999, 60_000, 60_001, 4_000_000]
            )
            rows.append(
                make_bid(
                    0,
                    bidder_id,
                    time,
                    auction=rng.choice(
                        ["busy"] * 12
                        + ["a2", "a10", f"own {bidder_id}", *_EDGE_CASE_STRINGS]
                    ),
                    merchandise="books",
                    device=rng.choice(
                        [
                            "dev2",
                            "dev2",
                            "dev10",
                            "Dev2",
                            f"own {bidder_id}",
                            *_EDGE_CASE_STRINGS,
                        ]
                    ),
                    country=rng.choice(["us"] * 9 + _EDGE_CASE_STRINGS),
                    ip=rng.choice(
                        [None] * 9
                        + [f"own {bidder_id}"] * 20
                        + ["", f"pool{rng.randrange(900)}"]
                    ),
                    url=rng.choice(
                        [None, "", "r1", "r" * 4000, f"r{rng.randrange(500)}"]
                    ),
                )
            )
    for row, bid_id in zip(
        rows, rng.sample(range(first_id, first_id + len(rows)), len(rows)), strict=True
    ):
        row["bid_id"] = bid_id
    return rows


def _generate_label_updates(rng, bidder_ids):
    base_timestamp = datetime.datetime(2024, 3, 31, 2, 30)
    rows = [
        (
            update_id,
            rng.choice(bidder_ids),
            rng.choice([0.0, 1.0, None]),
            base_timestamp.replace(microsecond=rng.randrange(3)),
        )
        for update_id in range(45)
    ]
    return rows + rows[:9]


def _runs(rng, bidder_ids):
    runs = [
        (1, "plain", "classifier", 0.4),
        (2, "leaky", "classifier", 0.5),
        (3, "diverged", "classifier", 0.5),
        (4, "never ran", "classifier", 0.5),
        (5, "spread", "autoencoder", 0.7),
        (6, "constant", "autoencoder", 1.1),
        (7, "one human", "autoencoder", 0.7),
    ]
    probabilities = [
        None,
        float("nan"),
        0.0,
        1.0,
        0.3,
        0.4,
        0.5,
        *(rng.random() for _ in range(25)),
    ]
    reconstruction_errors = [None, 0.0, 0.7, *(3 * rng.random() for _ in range(25))]
    score_choices = {
        1: probabilities,
        2: probabilities,
        5: reconstruction_errors,
        6: [0.2],
    }
    scores = [
        (
            run_id,
            epoch,
            bidder_id,
            rng.choice(["train", "test", "test"]),
            rng.choice(values),
        )
        for run_id, values in score_choices.items()
        for epoch in (1, run_id + 1)
        for bidder_id in bidder_ids
    ]
    leaked_rows = [row for row in scores if row[0] == 2][::5]
    scores += [
        (*row[:3], "train" if row[3] == "test" else "test", row[4])
        for row in leaked_rows
    ] + leaked_rows[-1:] * 150
    scores += [
        (3, 1, "hot", "test", 0.9),
        (3, 2, "hot", "test", float("nan")),
        (3, 2, "u1", "train", None),
    ]
    return {
        "experiment_runs": runs,
        "run_scores": [*scores, (7, 1, "hot", "test", 0.0)],
    }
