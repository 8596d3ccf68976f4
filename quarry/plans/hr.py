"""Staff history: department, title and salary periods joined by containment, and current state.

Every period table holds ``[from_date, to_date]`` validity periods per
employee; an open period ends on 9999-01-01, kept as an ordinary date.
All joins but the department lookup are on ``emp_no``, so when the tables
are too large to broadcast Spark shuffles each period table once on
``emp_no`` and the whole join chain reuses that partitioning. The current
values are found by one aggregation per employee and joined back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.time import days_between
from quarry.operators.joins import join_contained, with_value_in_force
from quarry.operators.windows import with_latest
from quarry.session import read_table
from quarry.sources import jdbc

OPEN_END = "9999-01-01"
EMPLOYEE_COLUMNS = ("emp_no", "birth_date", "first_name", "last_name", "gender", "hire_date")
HISTORY_COLUMNS = (
    *EMPLOYEE_COLUMNS,
    "from_date_dept",
    "to_date_dept",
    "dept_no",
    "dept_name",
    "title",
    "from_date_title",
    "to_date_title",
    "salary",
    "from_date_salary",
    "to_date_salary",
)
# The staff tables and the column that splits their database reads.
SNAPSHOT_TABLES = {
    "employees": "emp_no",
    "departments": None,
    "dept_emp": "emp_no",
    "titles": "emp_no",
    "salaries": "emp_no",
}


def _periods(df: DataFrame, suffix: str, *value_columns: str) -> DataFrame:
    return df.select(
        "emp_no",
        *value_columns,
        F.col("from_date").alias(f"from_date_{suffix}"),
        F.col("to_date").alias(f"to_date_{suffix}"),
    )


def history(
    employees: DataFrame,
    dept_emp: DataFrame,
    departments: DataFrame,
    titles: DataFrame,
    salaries: DataFrame,
    ordered: bool = True,
) -> DataFrame:
    """Every salary period inside a title period inside a department period, with names.

    Containment is inclusive at both ends: a salary period equal to its
    title period stays, one crossing a title or department change is
    dropped. Rows without a matching employee or department drop out.
    Sorted by employee and salary start unless ``ordered`` is False.
    """
    dept = _periods(dept_emp, "dept", "dept_no")
    title = _periods(titles, "title", "title")
    salary = _periods(salaries, "salary", "salary")
    dept_period, title_period = ("from_date_dept", "to_date_dept"), ("from_date_title", "to_date_title")
    salary_period = ("from_date_salary", "to_date_salary")
    rows = join_contained(dept, title, ["emp_no"], dept_period, title_period)
    rows = join_contained(rows, salary, ["emp_no"], title_period, salary_period)
    rows = rows.join(employees.select(*EMPLOYEE_COLUMNS), "emp_no")
    # The departments come last: everything before is joined by employee, without a shuffle where it is stored that way.
    rows = rows.join(departments.select("dept_no", "dept_name"), "dept_no")
    out = rows.select(*HISTORY_COLUMNS)
    return out.orderBy("emp_no", "from_date_salary") if ordered else out


def with_current(history_rows: DataFrame) -> DataFrame:
    """Add each employee's latest salary, title and department name, each by its own start date.

    Only the history rows count, so a salary period dropped by the
    containment join cannot be the current one.
    """
    return with_latest(
        history_rows,
        "emp_no",
        {
            "current_salary": ("salary", "from_date_salary"),
            "current_title": ("title", "from_date_title"),
            "current_dept_name": ("dept_name", "from_date_dept"),
        },
        method="window",  # an employee has few rows, and the history is computed once
    )


def department_salaries(dept_emp: DataFrame, departments: DataFrame, salaries: DataFrame) -> DataFrame:
    """Head count and current salary statistics per department, over current staff.

    Current staff hold a department period and a salary period that are
    both open; someone in two open departments counts in each.
    """
    open_end = F.lit(OPEN_END).cast("date")
    current_dept = dept_emp.where(F.col("to_date") == open_end).select("emp_no", "dept_no")
    current_salary = salaries.where(F.col("to_date") == open_end).select("emp_no", "salary")
    per_dept = (
        current_dept.join(current_salary, "emp_no")
        .groupBy("dept_no")
        .agg(
            F.count_distinct("emp_no").alias("n_employees"),
            F.avg("salary").alias("avg_salary"),
            F.min("salary").alias("min_salary"),
            F.max("salary").alias("max_salary"),
        )
    )
    return per_dept.join(departments.select("dept_no", "dept_name"), "dept_no", "left").select(
        "dept_no", "dept_name", "n_employees", "avg_salary", "min_salary", "max_salary"
    )


def _changes(periods: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """What each period adds to ``values`` at its ``start`` and takes off at its ``stop``, the first day without it."""

    def change(day: str, sign: int) -> Column:
        return F.struct(F.col(day).alias("start"), *[(sign * F.col(v)).alias(v) for v in values])

    return periods.select(*keys, F.inline(F.array(change("start", 1), change("stop", -1))))


def _in_force(changes: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the totals of ``values`` from each day with changes to the next, where ``n`` periods are in force.

    Totals hold all changes of a day. Of several changes on one day, only the
    last reaches to another day, so one row is left.
    """
    along = Window.partitionBy(*keys).orderBy("start")
    totals = [F.sum(v).over(along).alias(v) for v in values]
    return changes.select(*keys, "start", F.lead("start").over(along).alias("stop"), *totals).where("n > 0 and start < stop")


def monthly_staff(dept_emp: DataFrame, departments: DataFrame, titles: DataFrame, salaries: DataFrame) -> DataFrame:
    """Headcount and payroll per department and title on the first day of every month.

    A period holds its first day but not its last. The months reach from the
    earliest to the latest start of a salary. An employee counts once per
    department and title held on the day, each salary row of the day once.

    Rows are shuffled once, by employee, as periods. Only the totals per
    department and title are spread over their months.
    """
    first, last = salaries.agg(F.min("from_date"), F.max("from_date")).first()

    def monthly(df: DataFrame, *values: str | Column) -> DataFrame:
        """Each period from the first month whose first day it holds to the month after the last one."""
        month_after = lambda day: F.add_months(F.trunc(day, "month"), 1)
        start = month_after(F.date_sub(F.greatest("from_date", F.lit(first).cast("date")), 1))
        stop = month_after(F.least(F.date_sub("to_date", 1), F.lit(last).cast("date")))
        return df.select("emp_no", *values, start.alias("start"), stop.alias("stop"), F.lit(1).alias("n")).where("start < stop")

    dept = dept_emp.select("emp_no", "dept_no", F.col("from_date").alias("dept_from"), F.col("to_date").alias("dept_to"))
    both = titles.repartition("emp_no").join(dept.repartition("emp_no"), "emp_no").select(
        "emp_no",
        "dept_no",
        "title",
        F.greatest("from_date", "dept_from").alias("from_date"),
        F.least("to_date", "dept_to").alias("to_date"),
    )
    role = ["emp_no", "dept_no", "title"]
    roles = _in_force(_changes(monthly(both, "dept_no", "title"), role, ["n"]), role, ["n"])

    # Missing salaries are counted apart, as a payroll of nothing else is NULL.
    amounts = [F.coalesce("salary", F.lit(0)).alias("salary"), F.col("salary").isNotNull().cast("int").alias("n_paid")]
    sums = ["n", "n_paid", "salary"]
    pay = _in_force(_changes(monthly(salaries.repartition("emp_no"), *amounts), ["emp_no"], sums), ["emp_no"], sums)
    pay = pay.select("emp_no", F.col("start").alias("paid_from"), F.col("stop").alias("paid_to"), "n_paid", "salary")

    staff = roles.join(pay, "emp_no").select(
        "dept_no",
        "title",
        F.greatest("start", "paid_from").alias("start"),
        F.least("stop", "paid_to").alias("stop"),
        F.lit(1).alias("n"),
        "n_paid",
        "salary",
    )
    group = ["dept_no", "title"]
    changes = _changes(staff.where("start < stop"), group, sums).groupBy(*group, "start").agg(*[F.sum(v).alias(v) for v in sums])
    counts = _in_force(changes, group, sums).select(
        F.explode(F.sequence("start", F.add_months("stop", -1), F.expr("interval 1 month"))).alias("month"),
        "dept_no",
        "title",
        F.col("n").alias("n_employees"),
        F.when(F.col("n_paid") > 0, F.col("salary")).cast("bigint").alias("payroll"),
    )
    named = counts.join(departments.select("dept_no", "dept_name"), "dept_no", "left")
    return named.select("month", "dept_no", "dept_name", "title", "n_employees", "payroll")


def salary_period_days(salaries: DataFrame) -> DataFrame:
    """Length in whole days of every salary period (open periods measured to 9999-01-01)."""
    return salaries.select(
        "emp_no", "from_date", "to_date", days_between("to_date", "from_date").cast("int").alias("n_days")
    )


def title_tenure(titles: DataFrame) -> DataFrame:
    """Per title: periods, distinct employees, and the mean and longest days a period lasted.

    Open periods are measured to the last date the table knows (the latest
    start or closed end), found by one global aggregate whose single value
    is used as a literal.
    """
    open_end = F.lit(OPEN_END).cast("date")
    closed_end = F.when(F.col("to_date") != open_end, F.col("to_date"))
    last = titles.agg(F.greatest(F.max("from_date"), F.max(closed_end)).alias("d")).first()["d"]
    end = F.when(F.col("to_date") == open_end, F.lit(last).cast("date")).otherwise(F.col("to_date"))
    days = F.datediff(end, F.col("from_date"))
    return titles.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_periods"),
        F.count_distinct("emp_no").alias("n_employees"),
        F.avg(days).alias("avg_days"),
        F.max(days).cast("int").alias("max_days"),
    )


def store_by_employee(
    spark: SparkSession, frames: Mapping[str, DataFrame], database: str, buckets: int = 64
) -> dict[str, DataFrame]:
    """Save the staff tables in ``database``, those with ``emp_no`` bucketed and sorted by it.

    Tables bucketed the same way on the join key are co-located: joining
    them on ``emp_no`` (as ``history`` does) reads matching buckets side by
    side with no shuffle. Returns the stored tables by name.
    """
    stored = {}
    for name, df in frames.items():
        writer = df.write.mode("overwrite").format("parquet")
        if "emp_no" in df.columns:
            writer = writer.bucketBy(buckets, "emp_no").sortBy("emp_no")
        writer.saveAsTable(f"{database}.{name}")
        stored[name] = spark.table(f"{database}.{name}")
    return stored


def snapshot(
    spark: SparkSession,
    url: str,
    properties: Mapping[str, str],
    out_dir: str,
    num_partitions: int = 8,
) -> DataFrame:
    """Copy the five staff tables from a database to Parquet, splitting reads by ``emp_no`` ranges."""
    return jdbc.snapshot(spark, url, SNAPSHOT_TABLES, properties, out_dir, num_partitions)


def promotion_pay(titles: DataFrame, salaries: DataFrame) -> DataFrame:
    """Every change of title with the salary in force on that day and the raise that followed.

    The old title is the latest one that began earlier, the greatest if several
    began that day. Rows that repeat it are no change. ``raise_share`` is NULL
    without both salaries.
    """
    earlier = Window.partitionBy("emp_no").orderBy(F.unix_date("from_date")).rangeBetween(Window.unboundedPreceding, -1)
    changes = titles.select(
        "emp_no",
        F.col("from_date").alias("change_date"),
        F.max(F.struct("from_date", "title")).over(earlier)["title"].alias("old_title"),
        F.col("title").alias("new_title"),
    ).where("old_title != new_title")
    paid = with_value_in_force(changes, salaries, "emp_no", "change_date", "salary")
    return paid.withColumn("raise_share", F.try_divide(F.col("next_salary") - F.col("salary"), F.col("salary")))


# ---------------------------------------------------------------- jobs over a folder of tables
# Each *_job(spark, tables_dir) loads the tables it needs from
# <tables_dir>/<table>.parquet and runs the function above of the same name
# with its default parameters; jobs that write use fresh folders below the
# shared checkpoint folder.


def _tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, source_dir, name) for name in SNAPSHOT_TABLES}


def history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return history(**_tables(spark, source_dir))


def current_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return with_current(history(**_tables(spark, source_dir), ordered=False))


def department_salaries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return department_salaries(t["dept_emp"], t["departments"], t["salaries"])


def monthly_staff_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return monthly_staff(t["dept_emp"], t["departments"], t["titles"], t["salaries"])


def salary_period_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return salary_period_days(read_table(spark, source_dir, "salaries"))


def title_tenure_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return title_tenure(read_table(spark, source_dir, "titles"))


def promotion_pay_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return promotion_pay(read_table(spark, source_dir, "titles"), read_table(spark, source_dir, "salaries"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

HISTORY_SQL = (
    "SELECT e.emp_no, e.birth_date, e.first_name, e.last_name, e.gender, e.hire_date, "
    "de.from_date AS from_date_dept, de.to_date AS to_date_dept, de.dept_no, d.dept_name, "
    "t.title, t.from_date AS from_date_title, t.to_date AS to_date_title, "
    "s.salary, s.from_date AS from_date_salary, s.to_date AS to_date_salary "
    "FROM dept_emp de JOIN titles t ON t.emp_no = de.emp_no "
    "AND t.from_date >= de.from_date AND t.to_date <= de.to_date "
    "JOIN salaries s ON s.emp_no = t.emp_no AND s.from_date >= t.from_date AND s.to_date <= t.to_date "
    "JOIN employees e ON e.emp_no = de.emp_no JOIN departments d ON d.dept_no = de.dept_no "
    "ORDER BY e.emp_no, from_date_salary"
)
CURRENT_STATE_SQL = (
    f"WITH h AS ({HISTORY_SQL}) SELECT h.*, "
    "max({'o': from_date_salary, 'v': salary}) OVER (PARTITION BY emp_no).v AS current_salary, "
    "max({'o': from_date_title, 'v': title}) OVER (PARTITION BY emp_no).v AS current_title, "
    "max({'o': from_date_dept, 'v': dept_name}) OVER (PARTITION BY emp_no).v AS current_dept_name FROM h"
)
DEPARTMENT_SALARIES_SQL = (
    "SELECT de.dept_no, d.dept_name, count(DISTINCT de.emp_no) AS n_employees, avg(s.salary) AS avg_salary, "
    "min(s.salary) AS min_salary, max(s.salary) AS max_salary "
    "FROM dept_emp de JOIN salaries s ON s.emp_no = de.emp_no "
    "LEFT JOIN departments d ON d.dept_no = de.dept_no "
    "WHERE de.to_date = DATE '9999-01-01' AND s.to_date = DATE '9999-01-01' GROUP BY de.dept_no, d.dept_name"
)
SALARY_PERIOD_DAYS_SQL = (
    "SELECT emp_no, from_date, to_date, CAST(date_diff('day', from_date, to_date) AS INTEGER) AS n_days FROM salaries"
)
TITLE_TENURE_SQL = (
    "WITH last AS (SELECT greatest(max(from_date), max(to_date) FILTER (WHERE to_date <> DATE '9999-01-01')) AS d "
    "FROM titles), t AS (SELECT title, emp_no, date_diff('day', from_date, CASE WHEN to_date = DATE '9999-01-01' "
    "THEN (SELECT d FROM last) ELSE to_date END) AS days FROM titles) "
    "SELECT title, count(*) AS n_periods, count(DISTINCT emp_no) AS n_employees, avg(days)::DOUBLE AS avg_days, "
    "max(days)::INTEGER AS max_days FROM t GROUP BY title"
)
MONTHLY_STAFF_SQL = (
    "WITH m AS (SELECT unnest(generate_series(date_trunc('month', min(from_date))::TIMESTAMP, max(from_date)::TIMESTAMP, "
    "INTERVAL 1 MONTH))::DATE AS month, min(from_date) AS low FROM salaries), "
    "r AS (SELECT DISTINCT month, d.emp_no, dept_no, title FROM m JOIN dept_emp d ON d.from_date <= month AND month < d.to_date "
    "JOIN titles t ON t.emp_no = d.emp_no AND t.from_date <= month AND month < t.to_date WHERE month >= low) "
    "SELECT month, r.dept_no, dept_name, title, count(DISTINCT r.emp_no) AS n_employees, sum(salary)::BIGINT AS payroll "
    "FROM r JOIN salaries s ON s.emp_no = r.emp_no AND s.from_date <= month AND month < s.to_date "
    "LEFT JOIN departments n ON n.dept_no = r.dept_no GROUP BY ALL"
)
PROMOTION_PAY_SQL = """
    WITH changes AS (
        SELECT t.emp_no, t.from_date AS change_date, max({'d': e.from_date, 't': e.title}).t AS old_title, t.title AS new_title
        FROM titles t JOIN titles e ON e.emp_no = t.emp_no AND e.from_date < t.from_date GROUP BY ALL
    ), paid AS (
        SELECT c.*, (SELECT s.salary FROM salaries s WHERE s.emp_no = c.emp_no AND s.from_date <= change_date AND change_date < s.to_date
                ORDER BY s.from_date DESC LIMIT 1) AS salary,
            (SELECT s.salary FROM salaries s WHERE s.emp_no = c.emp_no AND s.from_date > change_date ORDER BY s.from_date LIMIT 1) AS next_salary
        FROM changes c WHERE old_title <> new_title
    )
    SELECT *, (next_salary - salary)::DOUBLE / nullif(salary, 0) AS raise_share FROM paid
"""
