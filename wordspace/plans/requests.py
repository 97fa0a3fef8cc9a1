"""Jobs over the similarity request log and the analogy probes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordspace.functions.times import utc_date
from wordspace.operators import query_log, similarity, spelling
from wordspace.operators.common_keys import common_keys, join_facts
from wordspace.operators.vectors import nonzero, served_vectors
from wordspace.session import new_work_dir
from wordspace.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    requests = query_log.distinct_requests(read_table(spark, tables_dir, "word_queries"))
    # The served table is looked up several times per job: compute it once.
    served = served_vectors(read_table(spark, tables_dir, "word_vectors")).persist()
    return requests, served


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw request log: distinct expressions need no de-duplication by id
    first, since repeated rows are copies."""
    return read_table(spark, tables_dir, "word_queries").select("expr")


def _by_expr(spark: SparkSession, tables_dir: str, requests: DataFrame, per_expr: DataFrame) -> DataFrame:
    """Attach expression-level results to requests; popular expressions are found in the raw log."""
    return join_facts(requests, per_expr, "expr", common=common_keys(_log(spark, tables_dir), "expr"))


def query_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed, lower-cased terms of every logged request."""
    return query_log.query_terms(read_table(spark, tables_dir, "word_queries"))


def query_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every request: empty, malformed, oov, zero_vector or ok."""
    requests, served = _inputs(spark, tables_dir)
    status = query_log.expression_outcomes(_log(spark, tables_dir), served)
    return _by_expr(spark, tables_dir, requests.select("query_id", "expr"), status).select(
        "query_id", "status", "message", "n_terms")


def missing_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first unknown word of every request that uses one."""
    requests, served = _inputs(spark, tables_dir)
    req = requests.select("query_id", "expr")
    parsed = query_log.parse_expressions(_log(spark, tables_dir).distinct())
    terms = query_log.expression_terms(parsed.where(F.col("positive").isNotNull()), "expr")
    missing = query_log.missing_words(terms, served, "expr")
    return _by_expr(spark, tables_dir, req, missing).select("query_id", "word")


def suggest_known_words(spark: SparkSession, tables_dir: str, distance: int = 2, n: int = 5) -> DataFrame:
    """For every unknown word of the request log, the served words closest in spelling."""
    asked = query_log.requests_per_word(read_table(spark, tables_dir, "word_queries")).persist()
    served = served_vectors(read_table(spark, tables_dir, "word_vectors")).select(
        "word", (nonzero(F.col("vector")) & (F.col("word") != "")).alias("offered")).persist()
    unknown = asked.join(served, "word", "left_anti")
    offered = served.where("offered").join(asked, "word", "left").select("word", F.coalesce("n_requests", F.lit(0)).alias("n_requests"))
    return spelling.suggestions(unknown, offered, distance, n)


def lookup_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed term of every request with its served vector."""
    requests, served = _inputs(spark, tables_dir)
    terms = query_log.expression_terms(query_log.parse_expressions(requests.select("query_id", "expr")),
                                       "query_id")
    # Terms are read three times, but parsed once. A vector is many times as large as its
    # term, so the number of tasks must not follow the size of the terms.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return query_log.term_vectors(terms.repartition(tasks).persist(), served, tasks).select("query_id", "sign", "pos", "word", "vector")


def compose_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query vector of every request whose words are all served."""
    requests, served = _inputs(spark, tables_dir)
    parsed = query_log.parse_expressions(_log(spark, tables_dir).distinct())
    terms = query_log.expression_terms(parsed.where(F.col("positive").isNotNull()), "expr")
    missing = query_log.missing_words(terms, served, "expr")
    composed = query_log.compose(query_log.term_vectors(terms, served).join(missing, "expr", "left_anti"),
                                 "expr")
    return _by_expr(spark, tables_dir, requests.select("query_id", "expr"), composed).select("query_id", "qvec", "n_terms")


def _answers(spark: SparkSession, tables_dir: str, exclude: str) -> DataFrame:
    _, served = _inputs(spark, tables_dir)
    _, ok = query_log.expression_status(_log(spark, tables_dir), served)
    # The search reads its inputs twice; keep them instead of re-running
    # the parse-lookup-compose plan.
    return query_log.nearest_words(ok.persist(), served.persist(), 5, exclude)


def analogies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five nearest words of every distinct answerable expression."""
    return _answers(spark, tables_dir, "single")


def analogies_exclude_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`analogies`, with every word of the expression excluded."""
    return _answers(spark, tables_dir, "all")


def synonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five nearest served words of every word asked alone."""
    _, served = _inputs(spark, tables_dir)
    parsed = query_log.parse_expressions(_log(spark, tables_dir).distinct())
    single = parsed.where(F.size("positive") + F.size("negative") == 1).select(
        F.col("positive")[0].alias("word")).distinct()
    live = served.where(nonzero(F.col("vector")))
    q = single.join(live, "word").select(F.col("word").alias("_q"),
                                         F.col("vector").cast("array<double>").alias("_qv"),
                                         F.array("word").alias("_x"))
    best = similarity.top_k(q, similarity.word_table(live), 5)
    return best.select(F.col("_q").alias("query_word"), F.col("rank").cast("int"),
                       F.col("_c").alias("word"), F.round("score", 6).alias("similarity"))


def all_pairs_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five nearest neighbours of every served word with a non-zero vector."""
    live = served_vectors(read_table(spark, tables_dir, "word_vectors")).where(nonzero(F.col("vector"))).persist()
    q = live.select(F.col("word").alias("_q"), F.col("vector").cast("array<double>").alias("_qv"),
                    F.array("word").alias("_x"))
    best = similarity.top_k(q, similarity.word_table(live), 5)
    return best.select(F.col("_q").alias("query_word"), F.col("rank").cast("int"),
                       F.col("_c").alias("word"), F.round("score", 6).alias("similarity"))


def answer_query_log(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer every logged request in one batch.

    Writes under ``out_dir``: ``status`` (one row per request) and
    ``neighbors`` (rank 1-5 of every ok request), then returns them
    combined: one row per ok request and rank, one row with null rank for any
    other request.  Bad requests become statuses; they never fail the batch.
    Each stage is stored once (served vectors, distinct requests, the
    per-expression table, the per-expression answers) so no stage is
    computed twice and a lost executor costs only its stage.
    """
    out_dir = out_dir or new_work_dir(spark, "answers")
    requests, served = _inputs(spark, tables_dir)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    served = stored(served.select("word", "vector"), "served")
    req = stored(requests.select("query_id", "expr"), "requests")
    exprs = stored(query_log.expression_table(req, served), "expressions")
    answers = stored(query_log.answer_table(exprs, served), "expression_answers")
    answered = stored(join_facts(req, answers, "expr"), "answers")
    stored(answered.select("query_id", "status", "message", "n_terms"), "status")
    stored(answered.select("query_id", F.inline("neighbors")), "neighbors")
    return query_log.answer_rows(answered, "query_id")


def query_oov_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unknown words users ask for most, with request and session counts."""
    requests, served = _inputs(spark, tables_dir)
    status = query_log.expression_outcomes(_log(spark, tables_dir), served)
    oov = status.where(F.col("status") == "oov").select("expr", F.col("missing_word").alias("word"))
    rows = _by_expr(spark, tables_dir, requests.select("query_id", "expr", "session_id", "asked_at"), oov)
    return rows.groupBy("word").agg(
        F.count("*").alias("n_queries"), F.countDistinct("session_id").alias("n_sessions"),
        F.min("asked_at").alias("first_asked"), F.max("asked_at").alias("last_asked"))


def query_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per UTC day, client and outcome."""
    requests, served = _inputs(spark, tables_dir)
    req = requests.select("query_id", "expr", "client", utc_date(F.col("asked_at")).alias("day"))
    # Count per distinct (day, client, expr) first: a popular expression
    # becomes one row per map task before the join with its status.
    per_expr = req.groupBy("day", "client", "expr").agg(F.count("*").alias("n"))
    status = query_log.expression_outcomes(_log(spark, tables_dir), served)
    joined = join_facts(per_expr, status.select("expr", "status"), "expr")
    return joined.groupBy("day", "client", "status").agg(F.sum("n").alias("n_queries"))


def popular_expressions(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The most asked requests per UTC day, spelling variants counted together.

    The canonical form lists the positive words sorted and joined by ' + ',
    then ' - ' and each negative word, sorted.
    """
    requests = query_log.distinct_requests(read_table(spark, tables_dir, "word_queries"))
    per_expr = (requests.select("expr", utc_date(F.col("asked_at")).alias("day"))
                .groupBy("day", "expr").agg(F.count("*").alias("n")))
    parsed = query_log.parse_expressions(per_expr.select("expr").distinct()).where(
        F.col("positive").isNotNull())
    negs = F.transform(F.sort_array("negative"), lambda w: F.concat(F.lit(" - "), w))
    form = F.concat(F.array_join(F.sort_array("positive"), " + "), F.array_join(negs, ""))
    forms = parsed.select("expr", form.alias("expr_form"))
    counts = per_expr.join(forms, "expr").groupBy("day", "expr_form").agg(F.sum("n").alias("n_queries"))
    w = Window.partitionBy("day").orderBy(F.desc("n_queries"), F.asc("expr_form"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("day", F.col("rank").cast("int"), "expr_form", "n_queries"))


def _probe_vectors(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Probes with cleaned words and, when a, b, c are served, q = a - b + c."""
    probes = read_table(spark, tables_dir, "analogy_probes")
    served = served_vectors(read_table(spark, tables_dir, "word_vectors")).persist()
    clean = probes.select("probe_id", "category",
                          *[F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")).alias(c) for c in ("a", "b", "c", "expected")])
    # One lookup for the three words of every probe.
    roles = clean.select("probe_id", F.explode(F.array(
        *[F.struct(F.lit(c).alias("role"), F.col(c).alias("word")) for c in ("a", "b", "c")])).alias("r"))
    found = (roles.select("probe_id", "r.role", "r.word")
             .join(served.select("word", F.col("vector").cast("array<double>").alias("v")), "word")
             .groupBy("probe_id").agg(*[F.first(F.when(F.col("role") == c, F.col("v")), ignorenulls=True)
                                        .alias(f"v_{c}") for c in ("a", "b", "c")]))
    joined = clean.join(found, "probe_id", "left")
    q = F.zip_with(F.zip_with("v_a", "v_b", lambda x, y: x - y), "v_c", lambda x, y: x + y)
    served_all = F.col("v_a").isNotNull() & F.col("v_b").isNotNull() & F.col("v_c").isNotNull()
    return joined.withColumn("q", F.when(served_all, q)), served


def evaluate_analogies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Is the expected word the best answer to a - b + c, inputs excluded?"""
    probes, served = _probe_vectors(spark, tables_dir)
    probes = probes.withColumn(
        "status", F.when(F.col("q").isNull(), "oov").when(~nonzero(F.col("q")), "zero_vector")
        .otherwise("ok"))
    ok = probes.where(F.col("status") == "ok").select(
        F.col("probe_id").alias("_q"), F.col("q").alias("_qv"), F.array("a", "b", "c").alias("_x"))
    live = served.where(nonzero(F.col("vector")))
    best = similarity.top_k(ok, similarity.word_table(live), 1).select(
        F.col("_q").alias("probe_id"), F.col("_c").alias("answer"),
        F.round("score", 6).alias("similarity"))
    return probes.join(best, "probe_id", "left").select(
        "probe_id", "category", "status", "answer", "similarity",
        F.when(F.col("answer").isNotNull(), F.col("answer") == F.col("expected")).alias("correct"))


def _answerable_probes(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    probes, served = _probe_vectors(spark, tables_dir)
    q = probes.where(F.col("q").isNotNull() & nonzero(F.col("q"))).select(
        F.col("probe_id").alias("_q"), F.col("q").alias("_qv"))
    return q, similarity.word_table(served.where(nonzero(F.col("vector"))))


def cosine_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine similarity of every answerable probe to every served word."""
    q, c = _answerable_probes(spark, tables_dir)
    return similarity.blocked_scores(q, c, None).select(
        F.col("_q").alias("probe_id"), F.col("_c").alias("word"), F.round("score", 6).alias("similarity"))


def top_k_neighbors(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` best-scoring words of every answerable probe."""
    q, c = _answerable_probes(spark, tables_dir)
    return similarity.top_k(q, c, n).select(
        F.col("_q").alias("probe_id"), F.col("rank").cast("int"), F.col("_c").alias("word"),
        F.round("score", 6).alias("similarity"))


def analogy_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analogy accuracy per probe category: probes, answerable probes,
    correct answers and their share among the answerable ones."""
    scored = evaluate_analogies(spark, tables_dir)
    return scored.groupBy("category").agg(
        F.count("*").alias("n_probes"),
        F.count_if(F.col("status") == "ok").alias("n_answered"),
        F.count_if(F.col("correct")).alias("n_correct")).withColumn(
        "accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_answered").cast("double")))


def request_vocabulary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: parsed requests, their terms, the terms whose word is
    served, and that share, to judge whether the vocabulary covers what
    users ask."""
    requests, served = _inputs(spark, tables_dir)
    req = requests.select("expr", utc_date(F.col("asked_at")).alias("day"))
    per_expr = req.groupBy("day", "expr").agg(F.count("*").alias("n"))
    parsed = query_log.parse_expressions(_log(spark, tables_dir).distinct()).where(F.col("positive").isNotNull())
    terms = query_log.expression_terms(parsed, "expr")
    known = terms.join(served.select("word", F.lit(1).alias("known")), "word", "left")
    per_term = known.groupBy("expr").agg(F.count("*").alias("t"), F.count("known").alias("k"))
    joined = per_expr.join(per_term, "expr")
    return joined.groupBy("day").agg(
        F.sum("n").alias("n_requests"), F.sum(F.col("n") * F.col("t")).alias("n_terms"),
        F.sum(F.col("n") * F.col("k")).alias("n_known_terms")).withColumn(
        "coverage", F.col("n_known_terms").cast("double") / F.col("n_terms").cast("double"))


def request_arrival_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of asking and client: requests, those logged more than a
    minute and more than an hour after they were asked, and the longest
    delay in seconds - the figures that set the streaming jobs' lateness."""
    requests = query_log.distinct_requests(read_table(spark, tables_dir, "word_queries"))
    delay = (F.unix_micros("logged_at") - F.unix_micros("asked_at")) / F.lit(1_000_000.0)
    rows = requests.select(utc_date(F.col("asked_at")).alias("day"), "client", delay.alias("delay"))
    return rows.groupBy("day", "client").agg(
        F.count("*").alias("n_requests"), F.count_if(F.col("delay") > 60).alias("n_over_minute"),
        F.count_if(F.col("delay") > 3600).alias("n_over_hour"), F.max("delay").alias("max_delay_seconds"))
