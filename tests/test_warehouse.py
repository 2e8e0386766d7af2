"""Reading source tables and querying them with SQL."""

from pyspark.sql import functions as F

from campuslens.sources.warehouse import Warehouse


def test_tables_use_declared_schemas_and_blank_text_is_null(spark, sf001):
    wh = Warehouse(spark, sf001)
    assert dict(wh.task_submission.dtypes)["task_submit_date"] == "timestamp_ntz"
    blanks = wh.raw("student_month").filter(F.col("marital_status") == "").count()
    assert blanks > 0
    assert wh.student_month.filter(F.col("marital_status") == "").count() == 0


def test_sql_over_registered_tables(spark, sf001):
    wh = Warehouse(spark, sf001)
    out = wh.sql("SELECT count(*) AS n FROM engagement WHERE course_number = :course",
                 course="C182").collect()[0].n
    assert out == wh.engagement.filter(F.col("course_number") == "C182").count()
