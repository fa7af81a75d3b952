"""Reports over the Q&A warehouse table (``qa_archive``) and the department keywords.

Each job takes a SparkSession and the folder holding the tables and returns a
lazy DataFrame; nothing is collected except the small, size-checked keyword list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qa_analytics.functions.text import NO_CONTENT, clean_label, normalize_text
from qa_analytics.operators import departments as dep
from qa_analytics.operators import doctors, duplicates, models, sketches, text_stats
from qa_analytics.operators.warehouse import keep_latest_load, warehouse_dedup, warehouse_dedup_for_counts
from qa_analytics.sources.storage import checkpoint_root, work_dir
from qa_analytics.sources.tables import load

RECORD_COLUMNS = ["std_day", "qus_title", "qus_dir", "qus_doc_id", "qus_doc", "qus_content", "qus_answer", "load_id", "loaded_at"]

# Default keyword of the single-department filter: internal medicine.
DEFAULT_KEYWORD = "내과"


def _archive(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "qa_archive")


def _keywords(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "department_keywords")


def _mentions_once(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Deduplicated rows with ``columns`` and an answer cut down to the department keywords in it."""
    answer = dep.keywords_only(F.col("qus_answer"), dep.load_departments(_keywords(spark, root)))
    return warehouse_dedup_for_counts(_archive(spark, root), **{c: F.col(c) for c in columns}, qus_answer=answer)


def tag_departments(spark: SparkSession, root: str) -> DataFrame:
    """Every warehouse row with each department its answer mentions."""
    tagged = dep.tag_departments(_archive(spark, root), _keywords(spark, root))
    return tagged.select("std_day", "qus_doc_id", "qus_dir", "dept_code", "qus_title", "qus_answer")


def filter_department(spark: SparkSession, root: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Warehouse rows whose answer mentions one keyword, all columns unchanged."""
    return dep.filter_department(_archive(spark, root), keyword).select(*RECORD_COLUMNS)


def select_qa_text(spark: SparkSession, root: str) -> DataFrame:
    """Question title, question and answer of every warehouse row."""
    return _archive(spark, root).select("qus_title", "qus_content", "qus_answer")


def department_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per day and department: rows mentioning it and their share of the day."""
    return dep.department_daily_counts(_archive(spark, root), _keywords(spark, root))


def warehouse_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse without rerun loads and exact repeats."""
    return warehouse_dedup(_archive(spark, root)).select(*RECORD_COLUMNS)


def department_weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day department counts and shares over deduplicated rows."""
    return dep.department_weekly_trend(_mentions_once(spark, root, "std_day"), _keywords(spark, root))


def doctor_answer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per doctor: answers, days, first and last day, department mentions and name."""
    depts = dep.load_departments(_keywords(spark, root))
    out = doctors.doctor_answer_counts(_mentions_once(spark, root, "std_day", "qus_doc_id", "qus_doc"), depts)
    return out.select("qus_doc_id", "name", "answers", "days", "first_day", "last_day", "dept_mentions")


def doctor_activity_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per doctor: active days, runs of consecutive days and the longest run with its first and last day."""
    # Repeated rows add no active day.
    return doctors.activity_streaks(keep_latest_load(_archive(spark, root)))


def top_doctors_per_department(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per department, the ten doctors with most mentioning answers."""
    rows = _mentions_once(spark, root, "qus_doc_id").where(F.col("qus_doc_id").isNotNull())
    return dep.top_doctors(dep.tag_departments(rows, _keywords(spark, root)), k)


def category_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per day and trimmed, NFC category: rows, 'No Content' questions and empty answers."""
    # The report only asks whether a text is empty or the short note for a missing question.
    starts = {c: F.substring(c, 1, len(NO_CONTENT) + 1) for c in ("qus_content", "qus_answer")}
    rows = warehouse_dedup_for_counts(_archive(spark, root), std_day=F.col("std_day"), qus_dir=F.col("qus_dir"), **starts)
    return text_stats.category_daily_counts(rows)


def keyword_search(spark: SparkSession, root: str, term: str = "MRI") -> DataFrame:
    """Deduplicated rows whose title, question or answer holds ``term`` in any case or Unicode form."""
    return text_stats.keyword_search(warehouse_dedup(_archive(spark, root)), term)


def department_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Rows mentioning both departments of every ordered pair."""
    return dep.department_cooccurrence(_mentions_once(spark, root), _keywords(spark, root))


def doctor_first_seen_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day: active, new and returning doctors."""
    return doctors.doctor_first_seen_daily(_archive(spark, root)).select("std_day", "active", "new", "returning")


def normalize_qa_text(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated rows with the text columns in analysis form."""
    rows = warehouse_dedup(_archive(spark, root))
    return text_stats.normalize_qa_text(rows).select(
        "std_day", "qus_title", "qus_dir", "qus_doc_id", "qus_doc", "qus_content", "qus_answer", "load_id"
    )


def answer_term_frequency(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The 100 most frequent answer terms with occurrence and answer counts."""
    answers = normalize_qa_text(spark, root).select("qus_answer")
    return text_stats.top_terms(text_stats.term_counts(answers, "qus_answer"), k)


# Reference SQL (DuckDB, tables as views under their names) stating what the jobs
# above return; tests compare each job with it.

DEDUP_SQL = """
loads AS (SELECT std_day, load_id, max(loaded_at) AS la FROM qa_archive GROUP BY std_day, load_id),
best AS (SELECT std_day, load_id FROM loads
         QUALIFY row_number() OVER (PARTITION BY std_day ORDER BY la DESC, load_id DESC) = 1),
dedup AS (SELECT DISTINCT q.* FROM qa_archive q JOIN best USING (std_day, load_id))
"""

TAG_DEPARTMENTS_SQL = """
SELECT q.std_day, q.qus_doc_id, q.qus_dir, k.dept_code, q.qus_title, q.qus_answer
FROM qa_archive q JOIN department_keywords k ON contains(q.qus_answer, k.keyword)
"""

FILTER_DEPARTMENT_SQL = """
SELECT * FROM qa_archive WHERE contains(qus_answer, '내과')
"""

SELECT_QA_TEXT_SQL = "SELECT qus_title, qus_content, qus_answer FROM qa_archive"

DEPARTMENT_DAILY_COUNTS_SQL = """
WITH days AS (SELECT std_day, count(*) AS total FROM qa_archive GROUP BY std_day),
hits AS (SELECT q.std_day, k.dept_code, count(*) AS n
         FROM qa_archive q JOIN department_keywords k ON contains(q.qus_answer, k.keyword)
         GROUP BY q.std_day, k.dept_code)
SELECT d.std_day, k.dept_code, coalesce(h.n, 0) AS n, coalesce(h.n, 0) / d.total AS share
FROM days d CROSS JOIN department_keywords k
LEFT JOIN hits h ON h.std_day = d.std_day AND h.dept_code = k.dept_code
"""

WAREHOUSE_DEDUP_SQL = f"WITH {DEDUP_SQL} SELECT * FROM dedup"

DEPARTMENT_WEEKLY_TREND_SQL = f"""
WITH {DEDUP_SQL},
cal AS (SELECT unnest(generate_series(min(std_day), max(std_day), INTERVAL 1 DAY))::DATE AS std_day FROM qa_archive),
grid AS (SELECT c.std_day, k.dept_code, k.keyword FROM cal c CROSS JOIN department_keywords k)
SELECT *, CASE WHEN total_7d > 0 THEN n_7d / total_7d END AS share_7d FROM (
  SELECT g.std_day, g.dept_code,
    (SELECT count(*) FROM dedup d WHERE d.std_day BETWEEN g.std_day - 6 AND g.std_day
       AND contains(d.qus_answer, g.keyword)) AS n_7d,
    (SELECT count(*) FROM dedup d WHERE d.std_day BETWEEN g.std_day - 6 AND g.std_day) AS total_7d
  FROM grid g)
"""

DOCTOR_ANSWER_COUNTS_SQL = f"""
WITH {DEDUP_SQL},
r AS (SELECT * FROM dedup WHERE qus_doc_id IS NOT NULL),
names AS (SELECT qus_doc_id, qus_doc AS name FROM r WHERE qus_doc IS NOT NULL
          GROUP BY qus_doc_id, qus_doc
          QUALIFY row_number() OVER (PARTITION BY qus_doc_id ORDER BY count(*) DESC, qus_doc) = 1)
SELECT r.qus_doc_id, any_value(n.name) AS name, count(*) AS answers, count(DISTINCT std_day) AS days,
  min(std_day) AS first_day, max(std_day) AS last_day,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM department_keywords k WHERE contains(r.qus_answer, k.keyword))) AS dept_mentions
FROM r LEFT JOIN names n USING (qus_doc_id)
GROUP BY r.qus_doc_id
"""

TOP_DOCTORS_PER_DEPARTMENT_SQL = f"""
WITH {DEDUP_SQL},
c AS (SELECT k.dept_code, d.qus_doc_id, count(*) AS n
      FROM dedup d JOIN department_keywords k ON contains(d.qus_answer, k.keyword)
      WHERE d.qus_doc_id IS NOT NULL GROUP BY k.dept_code, d.qus_doc_id)
SELECT dept_code, rank::INTEGER AS rank, qus_doc_id, n FROM (
  SELECT *, row_number() OVER (PARTITION BY dept_code ORDER BY n DESC, qus_doc_id) AS rank FROM c)
WHERE rank <= 10
"""

DEPARTMENT_COOCCURRENCE_SQL = f"""
WITH {DEDUP_SQL}
SELECT a.dept_code AS dept_a, b.dept_code AS dept_b,
  (SELECT count(*) FROM dedup d WHERE contains(d.qus_answer, a.keyword) AND contains(d.qus_answer, b.keyword)) AS n
FROM department_keywords a JOIN department_keywords b ON a.dept_code <= b.dept_code
"""

DOCTOR_FIRST_SEEN_DAILY_SQL = """
WITH p AS (SELECT DISTINCT std_day, qus_doc_id FROM qa_archive WHERE qus_doc_id IS NOT NULL),
f AS (SELECT qus_doc_id, min(std_day) AS first_day FROM p GROUP BY qus_doc_id)
SELECT std_day, count(*) AS active, count(*) FILTER (WHERE std_day = first_day) AS new,
  count(*) FILTER (WHERE std_day <> first_day) AS "returning"
FROM p JOIN f USING (qus_doc_id) GROUP BY std_day
"""

CATEGORY_DAILY_COUNTS_SQL = f"""
WITH {DEDUP_SQL}
SELECT std_day, nfc_normalize(trim(qus_dir)) AS category, count(*) AS n,
  count(*) FILTER (WHERE qus_content = 'No Content') AS no_content,
  count(*) FILTER (WHERE qus_answer IS NULL OR qus_answer = '') AS empty_answer
FROM dedup GROUP BY ALL
"""

KEYWORD_SEARCH_SQL = f"""
WITH {DEDUP_SQL},
f AS (SELECT std_day, qus_doc_id, qus_title,
        coalesce(contains(lower(nfc_normalize(qus_title)), 'mri'), false) AS in_title,
        coalesce(contains(lower(nfc_normalize(qus_content)), 'mri'), false) AS in_content,
        coalesce(contains(lower(nfc_normalize(qus_answer)), 'mri'), false) AS in_answer
      FROM dedup)
SELECT * FROM f WHERE in_title OR in_content OR in_answer
"""


def approx_top_terms(spark: SparkSession, root: str, min_share: float = 0.005) -> DataFrame:
    """Per department, answer terms holding at least ``min_share`` of its term occurrences.

    Counts are exact per (department, term) with map-side partial aggregation,
    so memory per task stays bounded by the hash-aggregate spill, and the
    result is within any tolerance of the exact share.
    """
    found = dep.mentions(F.col("qus_answer"), dep.load_departments(_keywords(spark, root)))
    tagged = _archive(spark, root).select(found.alias("departments"), "qus_answer").where(F.size("departments") > 0)
    # Normalized once for each answer, not for each department in it.
    clean = tagged.select("departments", normalize_text(F.col("qus_answer")).alias("qus_answer"))
    answers = clean.select(F.explode("departments").alias("dept_code"), "qus_answer")
    counts = text_stats.term_counts(answers, "qus_answer", ["dept_code"])
    totals = counts.groupBy("dept_code").agg(F.sum("n").alias("total"))
    out = counts.join(totals, "dept_code").where(F.col("n") >= F.col("total") * F.lit(min_share))
    return out.select("dept_code", "term", F.col("n").alias("est_n"))


def approx_distinct_doctors_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct doctors per day and trimmed category, and per day overall ('ALL')."""
    return sketches.distinct_doctors_by_day(_archive(spark, root))


def approx_answer_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile answer length per category."""
    return sketches.answer_length_quantiles(warehouse_dedup(_archive(spark, root)))


def stratified_sample_by_department(spark: SparkSession, root: str, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    """A reproducible sample of about one percent of each department's records."""
    rows = warehouse_dedup(_archive(spark, root))
    population = dep.tag_departments(rows, _keywords(spark, root)).select(
        "dept_code", "std_day", "qus_doc_id", "qus_title", "qus_answer", "qus_doc", "qus_dir", "qus_content", "load_id", "loaded_at"
    )
    sample = sketches.stratified_sample(population, "dept_code", fraction, seed)
    return sample.select("dept_code", "std_day", "qus_doc_id", "qus_title", "qus_answer")


def _normalized_answers(spark: SparkSession, root: str) -> DataFrame:
    rows = warehouse_dedup(_archive(spark, root))
    return rows.select("std_day", "qus_doc_id", normalize_text(F.col("qus_answer")).alias("qus_answer"))


def exact_duplicate_answers(spark: SparkSession, root: str) -> DataFrame:
    """Normalized answer texts reused verbatim by two or more records."""
    return duplicates.exact_duplicates(_normalized_answers(spark, root)).select(
        "answer_hash", "n_rows", "n_doctors", "first_day", "last_day"
    )


def near_duplicate_answers(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct normalized answers whose 5-character shingle sets are near copies."""
    texts = _normalized_answers(spark, root).select(F.col("qus_answer").alias("text")).where("text IS NOT NULL")
    return duplicates.near_duplicates(texts, threshold=threshold)


# Records before this day train the classifier; records from it on test it.
CLASSIFIER_SPLIT_DAY = "2022-06-01"
# Earlier records that train it at most, give or take a few in a thousand; all later ones are scored.
CLASSIFIER_TRAINING_ROWS = 1_000_000


def question_category_classifier(
    spark: SparkSession, root: str, model_path: str | None = None, training_rows: int = CLASSIFIER_TRAINING_ROWS
) -> DataFrame:
    """Train a board-category classifier on earlier records and report its accuracy on later ones.

    Of more than ``training_rows`` earlier records, about that many are drawn by hash:
    a model of fixed size gains little from more, while every pass of the fit reads them all.
    The fitted model is saved under ``model_path`` (by default a fresh folder in
    the shared checkpoint location) for scoring new records.
    """
    rows = warehouse_dedup(_archive(spark, root)).where(F.col("qus_dir").isNotNull())
    terms = models.record_terms(F.col("qus_title"), F.col("qus_content"), F.col("qus_answer"))
    # Fitting reads the features once per stage and iteration; they are computed
    # once and written to the shared checkpoint folder instead.
    checkpoint_root(spark)
    data = rows.select("std_day", clean_label(F.col("qus_dir")).alias("label"), terms.alias("terms")).checkpoint()
    train = data.where(F.col("std_day") < F.lit(CLASSIFIER_SPLIT_DAY).cast("date"))
    test = data.where(F.col("std_day") >= F.lit(CLASSIFIER_SPLIT_DAY).cast("date"))
    model = models.category_classifier().fit(models.drawn_by_hash(train, training_rows))
    model.write().save(model_path or work_dir(spark, "category_classifier") + "/model")
    predicted = models.predicted_labels(model, model.transform(test))
    return models.accuracy_by_label(predicted).select("label", "n_test", "correct", "accuracy")


def question_topic_clusters(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Topics of deduplicated questions (title and question text) by k-means: size and top terms."""
    rows = warehouse_dedup(_archive(spark, root))
    content = F.when(F.col("qus_content") != F.lit(NO_CONTENT), F.col("qus_content"))
    text = F.concat_ws(" ", F.coalesce("qus_title", F.lit("")), F.coalesce(content, F.lit("")))
    # IDF, k-means and the term counts each read the questions; they are built once.
    checkpoint_root(spark)
    questions = rows.select("std_day", "qus_doc_id", text.alias("text")).checkpoint()
    _, summary = models.topic_clusters(questions, k=k)
    return summary.select("topic", "n_questions", "top_terms")


def _normalized_sql(col: str) -> str:
    """DuckDB form of ``normalize_text``: NFC, no U+200B, NBSP/tab/CR/LF as spaces, spaces collapsed, trimmed."""
    return (
        f"trim(regexp_replace(regexp_replace(replace(nfc_normalize({col}), chr(8203), ''), "
        f"'[\\x{{00A0}}\\t\\n\\r]', ' ', 'g'), ' {{2,}}', ' ', 'g'))"
    )


NORMALIZE_QA_TEXT_SQL = f"""
WITH {DEDUP_SQL}
SELECT std_day, {_normalized_sql('qus_title')} AS qus_title, {_normalized_sql('qus_dir')} AS qus_dir, qus_doc_id, qus_doc,
  {_normalized_sql('qus_content')} AS qus_content, {_normalized_sql('qus_answer')} AS qus_answer, load_id
FROM dedup
"""

EXACT_DUPLICATE_ANSWERS_SQL = f"""
WITH {DEDUP_SQL},
n AS (SELECT std_day, qus_doc_id, {_normalized_sql('qus_answer')} AS a FROM dedup)
SELECT sha256(a) AS answer_hash, count(*) AS n_rows, count(DISTINCT qus_doc_id) AS n_doctors,
  min(std_day) AS first_day, max(std_day) AS last_day
FROM n WHERE a IS NOT NULL AND a <> '' GROUP BY a HAVING count(*) >= 2
"""

ANSWER_TERM_FREQUENCY_SQL = f"""
WITH {DEDUP_SQL},
a AS (SELECT row_number() OVER () AS rid, {_normalized_sql('qus_answer')} AS a FROM dedup),
t AS (SELECT rid, unnest(regexp_split_to_array(lower(a), '[^\\p{{L}}\\p{{Nd}}]+')) AS term FROM a),
c AS (SELECT term, count(*) AS n, count(DISTINCT rid) AS docs FROM t WHERE term <> '' GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY n DESC, term) AS INTEGER) AS rank, term, n, docs
FROM c QUALIFY rank <= 100
"""

DOCTOR_ACTIVITY_STREAKS_SQL = f"""
WITH {DEDUP_SQL},
p AS (SELECT DISTINCT qus_doc_id, std_day FROM dedup WHERE qus_doc_id IS NOT NULL),
r AS (SELECT qus_doc_id, std_day - CAST(row_number() OVER (PARTITION BY qus_doc_id ORDER BY std_day) AS INTEGER) AS run, std_day
      FROM p),
runs AS (SELECT qus_doc_id, run, count(*) AS length, min(std_day) AS s, max(std_day) AS e FROM r GROUP BY ALL),
longest AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY qus_doc_id ORDER BY length DESC, s) = 1)
SELECT b.qus_doc_id, CAST(t.active_days AS BIGINT) AS active_days, t.runs, b.length AS longest_streak,
  b.s AS streak_start, b.e AS streak_end
FROM longest b JOIN (SELECT qus_doc_id, sum(length) AS active_days, count(*) AS runs FROM runs GROUP BY qus_doc_id) t
USING (qus_doc_id)
"""
