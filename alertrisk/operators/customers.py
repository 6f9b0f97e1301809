"""Customer-level views across tables: statement features, activity spans and raw history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertrisk.functions.expressions import aggregate, union_by_name
from alertrisk.operators.daily import SOURCES
from alertrisk.sources.extracts import Tables

# Statement columns whose yearly mean and months of use are features.
STATEMENT_AMOUNTS = ("lupay", "usgam", "clamt", "csamt", "inamt", "cucsm", "cucah")


def build_statement_features(statements: DataFrame) -> DataFrame:
    """Compute the 16 ``_Year`` features per customer.

    A zero means that the facility was not used, so the means and the credit limit exclude zeros. The
    month counts exclude zeros but include nulls.
    """

    def nonzero_mean_sql(name: str) -> str:
        return f"try_divide(double(sum({name})), count_if({name} != 0))"

    amount_aggs = [
        (f"ccba{name}Amt_Year", nonzero_mean_sql(name)) for name in STATEMENT_AMOUNTS
    ]
    amount_aggs.insert(
        2, ("ccbacycamAax_Year", "double(max(if(cycam != 0, cycam, NULL)))")
    )
    count_aggs = [
        (f"ccba{name}Cnt_Year", f"count_if(NOT {name} <=> 0)")
        for name in (*STATEMENT_AMOUNTS, "byymm")
    ]
    return aggregate(statements, ["cust_id"], **dict(amount_aggs + count_aggs))


def compute_activity_spans(tables: Tables) -> DataFrame:
    """Return the first day, last day and number of active days per transaction source and customer."""
    activity_dfs = [
        tables[source.name].selectExpr(
            f"'{source.name}' AS source", "cust_id", f"{source.day} AS day"
        )
        for source in SOURCES
    ]
    return aggregate(
        union_by_name(activity_dfs).distinct(),
        ["source", "cust_id"],
        first_day="min(day)",
        last_day="max(day)",
        active_days="count(*)",
    )


def get_most_alerted_customer(custinfo: DataFrame) -> str | None:
    """Return the customer with the most distinct alerts, breaking ties by smallest id."""
    counts_df = aggregate(custinfo, ["cust_id"], alerts="count(DISTINCT alert_key)")
    top_row = counts_df.orderBy(F.desc("alerts"), "cust_id").first()
    return top_row.cust_id if top_row else None


def customer_history(tables: Tables, cust_id: str | None) -> DataFrame:
    """Return one customer's raw rows from all five customer tables. The filter is pushed down to each scan."""
    day_columns = {"custinfo": "int(NULL)", "ccba": "byymm"} | {
        source.name: source.day for source in SOURCES
    }
    history_dfs = [
        tables[name]
        .where(F.col("cust_id") == F.lit(cust_id))
        .selectExpr(
            f"'{name}' AS source",
            "cust_id",
            f"{day_col} AS day",
            *(
                f"`{column}`"
                for column in tables[name].columns
                if column not in ("cust_id", day_col)
            ),
        )
        for name, day_col in day_columns.items()
    ]
    return union_by_name(history_dfs).selectExpr("* EXCEPT (load_date)", "load_date")
