from __future__ import annotations

import random

import pandas as pd
import pytest

from alertrisk.session import build_session, get_shared_dir
from tests.support import compute_reference_features, get_data_dir, write_extracts


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("alertrisk tests", spark_conf)
    get_shared_dir(session)
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    """A dataset large enough for embeddings and clustering, but small enough for brute-force checks."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """A dataset with over 100 positives in the holdout set; with fewer, holdout metrics are mostly noise."""
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def alerts(data_dir) -> pd.DataFrame:
    return compute_reference_features(data_dir)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Synthetic edge-case extracts with many nulls and duplicates, skewed so one customer has a third of the rows."""
    rng = random.Random(7)
    customers = ["hot"] * 7 + ["HOT", " hot", ""] + [f"c{n}" for n in range(11)]

    def choice_or_null(*options):
        return rng.choice([*options, *options, None])

    def random_amount():
        return choice_or_null(
            0, round(rng.uniform(-50, 900), 2), round(rng.lognormvariate(8, 3), 2)
        )

    def random_day():
        return rng.choice([0, 340, 340, *range(322, 372)])

    def make_rows(count, **generators):
        rows = [
            {name: generate() for name, generate in generators.items()}
            for _ in range(count)
        ]
        return rows + rows[: count // 10]

    def make_transactions(count, day_column, **generators):
        rows = make_rows(
            count,
            cust_id=lambda: rng.choice(customers),
            **{day_column: random_day},
            **generators,
        )
        return [
            row | {"load_date": row[day_column] + rng.choice([0, 0, 0, 40])}
            for row in rows
        ]

    def random_alert_key():
        return rng.randrange(-20, 330)

    profiles = [
        {
            "alert_key": n,
            "cust_id": rng.choice([*customers, "idle"]),
            "risk_rank": choice_or_null(0, 3),
            "total_asset": random_amount(),
        }
        for n in range(-20, 310)
    ]
    statement_amounts = dict.fromkeys(
        ("lupay", "usgam", "cycam", "clamt", "inamt", "cucsm", "cucah"), random_amount
    )
    return write_extracts(
        tmp_path_factory.mktemp("odd"),
        custinfo=profiles + profiles[::9],
        train_alert=make_rows(
            420, alert_key=random_alert_key, date=lambda: min(random_day(), 364)
        ),
        train_answer=make_rows(
            420, alert_key=random_alert_key, sar_flag=lambda: int(rng.random() < 0.15)
        ),
        public_alert=make_rows(
            90, alert_key=random_alert_key, date=lambda: rng.randrange(365, 372)
        ),
        cdtx=make_transactions(
            900,
            "date",
            country=lambda: choice_or_null(130, 3),
            cur_type=lambda: choice_or_null(47, 1),
            amt=random_amount,
        ),
        dp=make_transactions(
            2500,
            "tx_date",
            debit_credit=lambda: choice_or_null("CR", "DB", "db", "CR ", ""),
            tx_amt=random_amount,
            exchg_rate=lambda: choice_or_null(1, 30.512345),
            tx_type=lambda: choice_or_null(1, 2),
            info_asset_code=lambda: choice_or_null(12, 4),
            txbranch=lambda: choice_or_null(1, 2, 3),
            cross_bank=lambda: choice_or_null(0, 1),
            atm=lambda: choice_or_null(0, 1),
        ),
        remit=make_transactions(
            120,
            "trans_date",
            trans_no=lambda: choice_or_null(0, 4),
            trade_amount_usd=random_amount,
        ),
        ccba=make_rows(
            40,
            cust_id=lambda: rng.choice(customers),
            byymm=lambda: rng.choice([0, 30]),
            **statement_amounts,
        ),
    )
