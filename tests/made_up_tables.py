"""Small input tables covering edge cases. All reviews, including the malformed ones, are synthetic test data."""

import random
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gainwood.sources.review_files import FIELDS
from gainwood.sources.tables import SCHEMAS, TRAITS, table_path

HEADER = "\t".join(FIELDS)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
_RATINGS = [
    *"1234555551",
    "",
    None,
    " 1",
    "+1",
    "01",
    "1.0",
    "-5",
    "５",
    "2147483648",
    "1\n",
    "+",
    " ",
]
_VOTES = [*"0112234", "10", "5", "", None, "-3", "-4", "x", "2147483647", "3 ", "+2"]
_FLAGS = [*"YYNNNy", "yes", " Y", "", None]
_CATEGORIES = ["Café & Tea"] * 30 + ["A/V", "a/v ", "", None] * 5
_BODIES = [
    None,
    "",
    "x" * 99,
    "x" * 100,
    "é" * 99,
    "é" * 299,
    "😀" * 49,
    "😀" * 50,
    "😀" * 150,
    "語" * 299,
    "语 " * 150,
    "Élan ÉLAN élan e\u0301lan",
    "Good<br />GOOD good2good",
    'it\'s "fine" \\ İstanbul 𝒜bc',
    "word " * 400 + "last",
]
_HELPFULNESS_DOMAINS = {
    "verified_purchase": ["true", "false"],
    "vine": ["true", "false"],
    "body_bucket": ["1", "2", "3"],
    "star_bucket": ["1", "2", "5"],
}
_TRAIT_DOMAINS = {name: ["a", "b", "never"] for name in TRAITS} | {
    "channel": ["it's", "back\\slash", "${env:HOME}", "", "é😀"],
    "device": ["x=y", "X=Y", '"quoted"'],
}
# Deliberately not in alphabetical order, since some jobs break ties by ordinal and others by name.
_VERDICTS = ["keep", "edit", "demote", "feature"]
_START_TIME = datetime(2024, 1, 1)


def write(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write tables as Parquet files and return the folder path."""
    for name, rows in tables.items():
        write_rows(table_path(str(folder), name), name, rows)
    return str(folder)


def write_rows(path: Path | str, table_name: str, rows: list[dict]) -> None:
    """Write one Parquet file with the schema of an input table."""
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    pq.write_table(
        pa.Table.from_pylist(
            rows, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
        ),
        path,
    )


def make_review_line(**fields: str | None) -> str:
    """Build a tab-separated review line, defaulting unspecified fields to a dash."""
    return "\t".join((fields.get(name, "-") or "").replace("\n", "") for name in FIELDS)


def make_tables_without_reviews() -> dict[str, list[dict]]:
    """Return all input tables with only the model and domain tables populated."""
    populated_tables = (
        "trait_domains",
        "saved_trees",
        "tree_releases",
        "product_trees",
    )
    return {
        name: rows if name in populated_tables else []
        for name, rows in awkward().items()
    }


def awkward() -> dict[str, list[dict]]:
    """Generate tables with nulls, duplicates, ties, hot keys, boundary values and corrupt tree nodes."""
    rng = random.Random(7)
    declared_domains = _TRAIT_DOMAINS | {"verdict": _VERDICTS, "no_such_column": ["a"]}
    return {
        "reviews": _with_duplicates(
            rng,
            [_random_archived_review(rng, review_id) for review_id in range(-5, 900)],
        ),
        "new_reviews": _with_duplicates(
            rng, [_random_new_review(rng, review_id) for review_id in range(880, 1100)]
        ),
        "vote_updates": _with_duplicates(
            rng, [_random_vote_update(rng, update_id) for update_id in range(900)]
        ),
        "review_lines": _random_review_lines(rng),
        "review_traits": [_random_traits(rng, review_id) for review_id in range(1500)],
        "trait_domains": [
            {"attribute": name, "value": value, "ordinal": ordinal}
            for name, values in declared_domains.items()
            for ordinal, value in enumerate(values, start=1)
        ],
        "saved_trees": _random_saved_trees(rng),
        "tree_releases": [
            {
                "model_name": "helpful_v6",
                "target_name": "helpful",
                "released_at": _START_TIME + timedelta(days=9),
            },
            {
                "model_name": "helpful_v1",
                "target_name": "helpful",
                "released_at": _START_TIME + timedelta(days=2),
            },
            {
                "model_name": "helpful_v2",
                "target_name": "helpful",
                "released_at": _START_TIME + timedelta(days=2),
            },
            {"model_name": "helpful_v3", "target_name": "helpful", "released_at": None},
            {
                "model_name": "Without nodes",
                "target_name": "helpful",
                "released_at": _START_TIME + timedelta(days=6),
            },
            {
                "model_name": "verdict_v1",
                "target_name": "verdict",
                "released_at": _START_TIME + timedelta(days=4),
            },
        ],
        "product_trees": _random_product_trees(rng),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[30]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _random_review(rng: random.Random, review_id: int) -> dict:
    return {
        "review_id": review_id,
        "marketplace": rng.choice(["XA", "XA", "xa", "", None]),
        "customer_id": rng.choice([None, 1, rng.randrange(150), rng.randrange(150)]),
        "product_id": rng.choice([None, 1, 1, rng.randrange(8), rng.randrange(200)]),
        "product_category": rng.choice([*_CATEGORIES, f"rare{review_id % 4}"]),
        "star_rating": rng.choice(_RATINGS),
        "helpful_votes": rng.choice(_VOTES),
        "total_votes": rng.choice(_VOTES),
        "vine": rng.choice(_FLAGS),
        "verified_purchase": rng.choice(_FLAGS),
        "review_headline": rng.choice(
            ["Fine", "fine", "", None, f"headline {review_id}"]
        ),
        "review_body": rng.choice(_BODIES),
    }


def _random_archived_review(rng: random.Random, review_id: int) -> dict:
    day = date(2019, 1, 1) + timedelta(days=rng.randrange(1100))
    exported_at = datetime(day.year, 12, 31, 23, 59, 59) + timedelta(
        seconds=rng.choice([0, 0, 1])
    )
    review_date = rng.choice([day] * 20 + [None, date(1970, 1, 1), date(2023, 6, 5)])
    return _random_review(rng, review_id) | {
        "review_date": review_date,
        "exported_at": exported_at,
    }


def _random_new_review(rng: random.Random, review_id: int) -> dict:
    submitted_at = _random_boundary_timestamp(rng, days=12)
    return _random_review(rng, review_id) | {
        "submitted_at": submitted_at,
        "queued_at": submitted_at,
    }


def _random_vote_update(rng: random.Random, update_id: int) -> dict:
    return {
        "update_id": update_id,
        "review_id": rng.choice(
            [1000, rng.randrange(800, 1150), rng.randrange(800, 1150)]
        ),
        "helpful_votes": rng.choice(_VOTES),
        "total_votes": rng.choice(_VOTES),
        "updated_at": _random_boundary_timestamp(rng, days=28),
    }


def _random_boundary_timestamp(rng: random.Random, days: int) -> datetime:
    """Return a timestamp within one microsecond of midnight, so that ties and near-ties are common."""
    return _START_TIME + timedelta(
        days=rng.randrange(days), microseconds=rng.choice([-1, 0, 0, 1])
    )


def _random_review_lines(rng: random.Random) -> list[dict]:
    def random_line() -> str:
        review = _random_review(rng, 0)
        fields = {
            name: value
            for name, value in review.items()
            if isinstance(value, str | None)
        }
        record = make_review_line(
            **fields, review_id=rng.choice(["", *map(str, rng.sample(range(500), 9))])
        )
        edge_case_lines = [
            "",
            "\t" * 14,
            HEADER,
            HEADER + "\textra",
            record[:20],
            record + "\textra\t",
            record.removesuffix("-"),
            make_review_line(review_body="", review_date=""),
            make_review_line(review_body="cut\tshort", review_headline='"open'),
        ]
        return rng.choice([record] * 30 + edge_case_lines)

    files = {
        "A first.tsv.gz": [HEADER, *(random_line() for _ in range(150))],
        "b+100%=[x].tsv": [random_line() for _ in range(300)],
        "blank.tsv": [""],
        "header_only.tsv": [HEADER],
    }
    rows = [
        {"file_name": name, "line_no": line_no, "line": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    rng.shuffle(rows)
    return rows


def _random_traits(rng: random.Random, review_id: int) -> dict:
    row = {
        name: rng.choice([v for v in values if v != "never"])
        for name, values in _TRAIT_DOMAINS.items()
    }
    row["reworded"] = row["prompted"]
    true_verdict = _VERDICTS[
        (row["photos"] == "a")
        + (row["channel"] in ("it's", "") and row["prompted"] == "a")
    ]
    row["verdict"] = rng.choice([true_verdict, true_verdict, rng.choice(_VERDICTS[:3])])
    if rng.random() < 0.15:
        row[rng.choice([*row])] = rng.choice([None, "A", " a"])
    return row | {"review_id": review_id}


def _random_saved_trees(rng: random.Random) -> list[dict]:
    node_ids, nodes = count(1), []

    def grow_tree(
        model: str,
        domains: dict,
        labels: list[str],
        depth: int,
        parent_id=None,
        branch_value=None,
    ) -> None:
        is_split = depth and (parent_id is None or rng.random() < 0.75)
        node = {
            "node_id": next(node_ids),
            "model_name": model,
            "parent_id": parent_id,
            "branch_value": branch_value,
            "kind": "split" if is_split else rng.choice(["leaf"] * 5 + ["empty"]),
            "split_attribute": rng.choice([*domains]) if is_split else None,
            "prediction": rng.choice(labels),
        }
        is_corrupt = parent_id is not None and rng.random() < 0.1
        nullable_columns = [
            "parent_id",
            "branch_value",
            "split_attribute",
            "prediction",
        ]
        nodes.append(
            node | {rng.choice(nullable_columns): None} if is_corrupt else node
        )
        remaining_domains = {
            name: values
            for name, values in domains.items()
            if name != node["split_attribute"]
        }
        for value in domains.get(node["split_attribute"], []):
            grow_tree(
                model, remaining_domains, labels, depth - 1, node["node_id"], value
            )

    for model, depth in [
        ("helpful_v1", 2),
        ("helpful_v2", 3),
        ("helpful_v3", 0),
        ("helpful_v6", 4),
    ]:
        grow_tree(model, _HELPFULNESS_DOMAINS, ["true", "false"], depth)
    split_traits = ("channel", "device", "photos", "prompted", "locale", "reports")
    grow_tree(
        "verdict_v1",
        {name: _TRAIT_DOMAINS[name] for name in split_traits},
        [*_VERDICTS, "undeclared"],
        5,
    )
    rng.shuffle(nodes)
    return nodes


def _random_product_trees(rng: random.Random) -> list[dict]:
    """Generate trees for a few high-volume products and one without reviews. Node IDs overlap with ``saved_trees``."""
    product_ids = {"helpful_v6": 1, "helpful_v1": 2, "helpful_v3": 3, "helpful_v2": 999}
    nodes = _random_saved_trees(rng)
    return [
        node | {"product_id": product_ids[node["model_name"]]}
        for node in nodes
        if node["model_name"] in product_ids
    ]
