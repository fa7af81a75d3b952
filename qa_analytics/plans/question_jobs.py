"""Jobs that help to answer new questions: departments their words point to, and similar answered ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qa_analytics.functions.text import normalize_text
from qa_analytics.operators import questions as Q
from qa_analytics.operators.departments import load_departments
from qa_analytics.plans.crawl_jobs import answer_assembly
from qa_analytics.plans.warehouse_reports import DEDUP_SQL, _normalized_sql, normalize_qa_text
from qa_analytics.sources.storage import checkpoint_root
from qa_analytics.sources.tables import load


def department_question_terms(spark: SparkSession, root: str, min_score: float = 6.63) -> DataFrame:
    """Words of patients' questions that point to a department, judged by the departments the answers mention."""
    answered = normalize_qa_text(spark, root).where(F.col("qus_answer").isNotNull())
    return Q.department_terms(answered, load_departments(load(spark, root, "department_keywords")), min_score)


def _key(terms: Column) -> Column:
    return F.sha2(F.array_join(F.array_sort(terms), " "), 256).alias("key")


def similar_answered_questions(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """For every crawled question the most similar one answered in the warehouse, with its answer.

    Questions are compared as sets of words, so equal sets are compared once however
    often they were asked.
    """
    terms = Q.question_terms(F.col("qus_content"))
    # Both sides are read several times, so they are built once.
    checkpoint_root(spark)
    new = answer_assembly(spark, root).select("std_day", "url", normalize_text(F.col("qus_content")).alias("qus_content"))
    new = new.select("std_day", "url", terms.alias("terms")).where(F.size("terms") > 0)
    new = new.select("std_day", "url", "terms", _key(F.col("terms"))).checkpoint()
    known = normalize_qa_text(spark, root).where(F.col("qus_answer") != F.lit("")).select("qus_content", "qus_answer", terms.alias("terms"))
    known = known.where(F.size("terms") > 0).groupBy(_key(F.col("terms"))).agg(
        F.min(F.struct("qus_content", "qus_answer", "terms")).alias("q")
    ).select("key", "q.*").checkpoint()
    best = Q.most_similar(new.select("key", "terms").dropDuplicates(["key"]), known.select("key", "terms"), threshold)
    texts = known.select(
        F.col("key").alias("match"), F.col("qus_content").alias("match_content"), F.col("qus_answer").alias("match_answer")
    )
    return new.select("std_day", "url", "key").join(best.join(texts, "match"), "key").select(
        "std_day", "url", "match_content", "match_answer", "similarity"
    )


# Reference SQL (DuckDB, tables as views under their names) stating what the job
# above returns; tests compare the job with it.

_TERMS_SQL = "regexp_split_to_array(lower(CASE WHEN {0} IS NULL OR {0} = 'No Content' THEN '' ELSE {0} END), '[^\\p{{L}}\\p{{Nd}}]+')"

DEPARTMENT_QUESTION_TERMS_SQL = f"""
WITH {DEDUP_SQL},
r AS (SELECT row_number() OVER () AS id, {_normalized_sql('qus_title')} AS t, {_normalized_sql('qus_content')} AS c,
        {_normalized_sql('qus_answer')} AS a FROM dedup WHERE qus_answer IS NOT NULL),
w AS (SELECT DISTINCT id, a, unnest(list_concat({_TERMS_SQL.format('t')}, {_TERMS_SQL.format('c')})) AS term FROM r),
nt AS (SELECT term, count(*) AS n_term FROM w WHERE term <> '' GROUP BY term),
nb AS (SELECT dept_code, term, count(*) AS n_both FROM w JOIN department_keywords k ON contains(w.a, k.keyword)
       WHERE term <> '' GROUP BY ALL),
nd AS (SELECT dept_code, count(*) AS n_dept FROM r JOIN department_keywords k ON contains(r.a, k.keyword) GROUP BY dept_code),
o AS (SELECT *, (SELECT count(*) FROM r) AS n FROM nb JOIN nt USING (term) JOIN nd USING (dept_code)),
cells AS (
  SELECT *, unnest([
    {{'o': n_both, 'e': n_term * n_dept / n}},
    {{'o': n_term - n_both, 'e': n_term * (n - n_dept) / n}},
    {{'o': n_dept - n_both, 'e': (n - n_term) * n_dept / n}},
    {{'o': n - n_term - n_dept + n_both, 'e': (n - n_term) * (n - n_dept) / n}}]) AS cell
  FROM o WHERE n_both / n_term > n_dept / n)
SELECT dept_code, term, n_term, n_both, 2 * sum(CASE WHEN cell.o > 0 THEN cell.o * ln(cell.o / cell.e) ELSE 0 END) AS score
FROM cells GROUP BY dept_code, term, n_term, n_both HAVING score >= 6.63
"""
