"""Ad-hoc queries: a user's SQL over the analysis view, and direct log-file queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtally.schema import VIEW_NAME


def custom_sql(spark: SparkSession, view: DataFrame, sql: str, params: list | None = None,
               view_name: str = VIEW_NAME) -> DataFrame:
    """Run a SELECT statement with positional ``?`` parameters over the analysis view.

    The view is registered as ``view_name`` first.  The statement is Spark
    SQL; parameters are bound by Spark, never spliced into the text.
    """
    text = sql.strip()
    if not text.lower().startswith(("select", "with")):
        raise ValueError("only SELECT statements are run")
    view.createOrReplaceTempView(view_name)
    return spark.sql(text, args=list(params or []))


def query_log_file(
    source: DataFrame,
    columns: str | None = None,
    where: dict | None = None,
    predicate: str | None = None,
    group_by: str | None = None,
    order_by: str | None = None,
    limit: int = 0,
    with_columns: str | None = None,
    view_name: str = "log_file",
) -> DataFrame:
    """Query log rows directly, as a caller describes it.

    The rows are registered as ``view_name`` and one Spark SQL statement is
    built from the parts: ``columns`` (the select list, aggregates allowed
    with ``group_by``), ``where`` equality filters ANDed with the free
    ``predicate``, ``group_by``, ``order_by`` and ``limit`` (applied when
    above 0).  ``with_columns`` is an outer select list applied after the
    limit.  Equality filter values are bound as named parameters, never
    spliced into the text; column names are quoted as identifiers.
    """
    spark = source.sparkSession
    source.createOrReplaceTempView(view_name)
    conditions, args = [], {}
    for i, (name, value) in enumerate((where or {}).items()):
        conditions.append(f"`{name.replace('`', '``')}` = :p{i}")
        args[f"p{i}"] = value
    if predicate:
        conditions.append(f"({predicate})")
    sql = f"SELECT {columns or '*'} FROM {view_name}"
    if conditions:
        sql += " WHERE " + " AND ".join(conditions)
    if group_by:
        sql += f" GROUP BY {group_by}"
    if order_by:
        sql += f" ORDER BY {order_by}"
    if limit and limit > 0:
        sql += f" LIMIT {int(limit)}"
    if with_columns:
        sql = f"SELECT {with_columns} FROM ({sql}) AS q"
    return spark.sql(sql, args=args or None)
