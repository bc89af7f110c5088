"""Small shop datasets for tests. All customers, orders and corrupted lines are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallycart.sources.schemas import QUARANTINE, SCHEMAS

INPUT_TABLES = [table for table in SCHEMAS if table != QUARANTINE]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "sp",
    " SP",
    "ＳＰ",
    "😀",
    "é",
    "é",
    'a,"b"',
    "back\\slash",
    "two\r\nlines",
    "#",
    "null",
]
EDGE_CASE_FIELDS = [
    *[
        "",
        " ",
        "-",
        "NaN",
        "１２",
        " 4",
        "4 ",
        "4\n",
        "+4",
        "4.",
        ".5",
        "1e3",
        "12.345",
        "-0",
        "-7.5",
        "007",
    ],
    *["999999999", "1000000000", "9" * 16 + ".99", "9" * 17],
    *[
        "2018-02-29",
        "2016-02-29",
        "2018-13-01",
        "2018-1-05",
        "2018-10-05\n",
        "2018-10-05T",
        "0000-01-01",
        "1582-10-10",
    ],
]

_SPLIT_RANGES = {
    "frequency": (1, 4),
    "log_monetary": (3, 7),
    "log_recency": (3, 6),
    "customer_age_days": (50, 500),
    "avg_review_score": (1, 5),
    "late_delivery_rate": (0, 1),
    "rfm_score": (4, 10),
    "state_encoded": (0, 3),
}


def write_table(path, table, rows):
    records = [dict(zip(SCHEMAS[table].names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table])), path)


def write_shop(output_dir, tables):
    """Write all input tables to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for table in INPUT_TABLES:
        write_table(Path(output_dir) / f"{table}.parquet", table, tables.get(table, []))
    return str(output_dir)


def make_landing_rows(*lines):
    """Build landing rows from ``(line_id, target, line)`` tuples."""
    return [
        (line_id, datetime(2018, 11, 1), target, line)
        for line_id, target, line in lines
    ]


def worked_example():
    """Return a dataset of four customers and six orders, small enough to verify every result by hand."""

    def parse_date(month_day):
        return month_day and date.fromisoformat(f"2018-{month_day}")

    products = {"toy": (Decimal(100), Decimal(10)), "book": (Decimal(50), Decimal(5))}
    orders = [
        ("1", "a", "01-10", "01-20", "01-25", "delivered", "x", ["toy", "book"], 5),
        ("2", "a", "04-02", "04-12", "04-10", "delivered", "x", ["toy"], 2),
        ("3", "b", "02-05", "02-10", "02-10", "delivered", "y", ["book"], 4),
        ("4", "b", "03-15", None, "03-25", "cancelled", "y", ["toy"], None),
        ("5", "c", "04-01", None, "04-10", "delivered", "y", ["toy"], None),
        ("6", "b", "07-01", "07-05", "07-10", "delivered", "y", ["toy"], None),
    ]
    items = [
        (order[0], product, order[6], *products[product])
        for order in orders
        for product in order[7]
    ]
    return {
        "customers": [
            ("a", "SP", None),
            ("b", "RJ", None),
            ("c", "BA", None),
            ("d", "MG", None),
        ],
        "sellers": [("x", "SP", "toys"), ("y", "SP", "books")],
        "products": [
            (product, f"{product}s", price, 100)
            for product, (price, _) in products.items()
        ],
        "shop_orders": [
            (*order[:2], *map(parse_date, order[2:5]), order[5]) for order in orders
        ],
        "order_items": [
            (item_id, *item) for item_id, item in enumerate(items, start=1)
        ],
        "reviews": [
            (f"r{order[0]}", order[0], order[8], parse_date(order[3]))
            for order in orders
            if order[8]
        ],
    }


def random_model(seed=1, trees=12, depth=4, ranges=_SPLIT_RANGES):
    """Generate node rows for random trees. The first is a single leaf, and paths often split on a feature twice."""
    rng, rows = random.Random(seed), []

    def build_subtree(tree, node, remaining_depth, cover):
        if not remaining_depth or (node and rng.random() < 0.2):
            rows.append(
                (
                    f"{tree}-{node}",
                    tree,
                    node,
                    "leaf",
                    0.0,
                    -1,
                    -1,
                    rng.uniform(-0.6, 0.6),
                    cover,
                )
            )
            return
        feature = rng.choice(list(ranges))
        yes_cover = cover * rng.randint(1, 7) / 8
        yes, no = 2 * node + 1, 2 * node + 2
        rows.append(
            (
                f"{tree}-{node}",
                tree,
                node,
                feature,
                float(rng.randint(*ranges[feature])),
                yes,
                no,
                0.0,
                cover,
            )
        )
        build_subtree(tree, yes, remaining_depth - 1, yes_cover)
        build_subtree(tree, no, remaining_depth - 1, cover - yes_cover)

    for tree in range(trees):
        build_subtree(tree, 0, depth if tree else 0, 4096.0)
    return rows


def edge_case_shop(seed=7):
    """Generate a shop dataset that exercises edge cases.

    Includes nulls in every nullable column, unusual strings, orphaned foreign keys, ties,
    duplicates and skewed keys that account for a third of the rows.
    """
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def random_key(prefix, count):
        return maybe_null(
            f"{prefix}0"
            if rng.random() < 1 / 3
            else f"{prefix}{rng.randrange(count + count // 10)}"
        )

    def random_text(*common_values):
        return rng.choice(common_values if rng.random() < 0.8 else EDGE_CASE_TEXTS)

    def random_date(start=date(2017, 1, 1), min_days=0, max_days=660):
        return maybe_null(
            (start or date(2018, 1, 1)) + timedelta(rng.randint(min_days, max_days))
        )

    def random_amount():
        return maybe_null(
            Decimal(rng.choice([0, 1000, 1000, 2505, -300, rng.randrange(20000)])) / 100
        )

    def random_customer_id():
        return (
            rng.choice(EDGE_CASE_TEXTS) if rng.random() < 0.05 else random_key("c", 200)
        )

    def make_order(i):
        order_date = random_date()
        status = (
            random_text(*["delivered"] * 20, "cancelled", "Delivered")
            if i
            else "delivered"
        )
        return (
            f"o{i}",
            random_customer_id(),
            order_date,
            random_date(order_date, -2, 40),
            random_date(order_date, 10, 30),
            status,
        )

    def make_exposure(i):
        variant = random_text("control", "treatment")
        converted = maybe_null(rng.choice([0, 0, 0, 1, 1, 2, -1]))
        return (
            3 * i,
            random_key("e", 12),
            variant,
            random_customer_id(),
            maybe_null("view"),
            random_date(date(2018, 2, 1), 0, 45),
            converted,
        )

    def make_landing_line(line_id):
        target = rng.choice([*list(tables)[:7] * 5, "Customers", "", None])
        row = rng.choice(tables.get(target, [("x",)]))
        fields = [
            "" if value is None else str(value)
            for value in (row[1:] if target in surrogate_key_tables else row)
        ]
        if target not in surrogate_key_tables and rng.random() < 0.7:
            fields[0] = random_key("new", 40) or ""
        if rng.random() < 0.5:
            fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
        return (
            line_id,
            random_timestamp(),
            target,
            maybe_null(",".join(fields) + rng.choice([""] * 15 + [","])),
        )

    def random_timestamp():
        # This range spans the hour skipped by the daylight saving time transition in New York.
        return datetime(2018, 3, 11) + timedelta(seconds=rng.randrange(5 * 3600))

    def make_request(request_id):
        def random_param(*common_values):
            return rng.choice(
                common_values
                if rng.random() < 0.8
                else [None, 0.0, 1.0, -0.1, 5.0, math.nan, math.inf]
            )

        endpoint = rng.choice(
            ["predict", "predict", "ab-test", "power-analysis", "Predict"]
        )
        experiment = rng.choice(
            [random_key("e", 12), rng.choice([*edge_case_experiments, "unknown"])]
        )
        power_params = (
            random_param(None, 0.01, 0.3),
            random_param(0.05, 0.5, 0.995),
            random_param(0.01, -0.02, 0.001, 1e-7),
            random_param(None, 0.31, 0.95),
        )
        return (
            request_id,
            random_timestamp(),
            endpoint,
            random_customer_id(),
            experiment,
            *power_params,
        )

    def make_prediction(run_id, customer_id):
        boundary_scores = [
            None,
            -1.0,
            0.0,
            0.35,
            0.5,
            0.65,
            1.0,
            0.97305,
            0.99995,
            1.5,
            math.nan,
        ]
        score = rng.choice(
            [rng.choice(boundary_scores), round(rng.random(), 1), rng.random()]
        )
        return (
            run_id,
            customer_id,
            score,
            {"churners": 1, "open": None}.get(
                run_id, rng.choice([0, 0, 1, 1, 2, None])
            ),
        )

    def add_duplicates(rows):
        all_rows = (
            rows + rng.sample(rows, len(rows) // 10) + [rows[1]] * (len(rows) // 2)
        )
        return rng.sample(all_rows, len(all_rows))

    states = ("SP", "RJ", "MG", "RS", "PR", "BA")
    surrogate_key_tables = ("order_items", "ab_events")
    customer_ids = [f"c{i}" for i in range(200)] + EDGE_CASE_TEXTS[1:]
    edge_case_experiments = {
        "no control": [("treatment", 1), ("treatment", 0)],
        "no treatment": [("control", 0)],
        "no arms": [("holdout", 1)],
        "nobody converts": [("control", 0), ("treatment", 0)],
        "all convert": [("control", 1), ("treatment", 1)],
        "free_shipping_banner": [("control", 0), ("treatment", 1), (None, None)] * 30,
        "backfires": [("control", 1), ("control", 0), ("treatment", 0)] * 20,
    }
    edge_case_events = [
        (name, *outcome)
        for name, outcomes in edge_case_experiments.items()
        for outcome in outcomes
    ]
    tables = {
        "customers": [
            (customer_id, random_text(*states), random_date())
            for customer_id in customer_ids
        ],
        "sellers": [
            (f"s{i}", random_text("SP", "RJ", None), random_text("toys"))
            for i in range(70)
        ],
        "products": [
            (f"p{i}", random_text("toys", "books"), random_amount(), maybe_null(100))
            for i in range(40)
        ],
        "shop_orders": [make_order(i) for i in range(900)],
        "order_items": [
            (
                2 * i,
                random_key("o", 900),
                random_key("p", 40),
                random_key("s", 70),
                random_amount(),
                random_amount(),
            )
            for i in range(2500)
        ],
        "reviews": [
            (
                f"r{i}",
                random_key("o", 900),
                maybe_null(rng.randint(0, 6)),
                random_date(),
            )
            for i in range(800)
        ],
        "ab_events": [make_exposure(i) for i in range(1500)]
        + [
            (
                3 * i + 1,
                name,
                variant,
                random_customer_id(),
                "view",
                random_date(),
                converted,
            )
            for i, (name, variant, converted) in enumerate(edge_case_events)
        ],
    }
    return tables | {
        "landing_lines": add_duplicates([make_landing_line(i) for i in range(1200)]),
        "api_requests": add_duplicates([make_request(i) for i in range(700)]),
        "past_predictions": add_duplicates(
            [
                make_prediction(run_id, customer_id)
                for run_id in ("a", " a", "", 'x,"y"\n', "churners", "open")
                for customer_id in customer_ids
            ]
        ),
        "model_nodes": random_model(),
    }
