"""Declared schemas of the input tables."""

_BID_COLUMNS = {
    "bid_id": "BIGINT",
    "bidder_id": "STRING",
    "auction": "STRING",
    "merchandise": "STRING",
    "device": "STRING",
    "time": "BIGINT",
    "country": "STRING",
    "ip": "STRING",
    "url": "STRING",
}
_BIDDER_COLUMNS = {
    "bidder_id": "STRING",
    "payment_account": "STRING",
    "address": "STRING",
}

TABLE_COLUMNS = {
    "bids": _BID_COLUMNS,
    "new_bids": _BID_COLUMNS,
    "bidder_labels": {**_BIDDER_COLUMNS, "outcome": "DOUBLE"},
    "score_roster": _BIDDER_COLUMNS,
    "label_updates": {
        "update_id": "BIGINT",
        "bidder_id": "STRING",
        "outcome": "DOUBLE",
        "reviewed_at": "TIMESTAMP_NTZ",
    },
    "csv_lines": {
        "file_name": "STRING",
        "line_no": "BIGINT",
        "feed": "STRING",
        "line": "STRING",
    },
    "experiment_runs": {
        "run_id": "BIGINT",
        "run_name": "STRING",
        "model_type": "STRING",
        "threshold": "DOUBLE",
    },
    "run_scores": {
        "run_id": "BIGINT",
        "epoch": "INT",
        "bidder_id": "STRING",
        "split": "STRING",
        "score": "DOUBLE",
    },
    "checkpoints": {
        "model_type": "STRING",
        "threshold": "DOUBLE",
        "input_dim": "INT",
        "n_steps": "INT",
        "features": "ARRAY<STRING>",
    },
    "checkpoint_tensors": {
        "tensor_name": "STRING",
        "model_type": "STRING",
        "shape": "ARRAY<INT>",
        "cells": "ARRAY<FLOAT>",
    },
}


def get_schema_ddl(table: str) -> str:
    """Return a table's schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_COLUMNS[table].items()
    )
