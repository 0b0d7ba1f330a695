"""Attack detection: train the payload classifier and apply it to the access log.

The classifier is trained once per job from the labelled corpus and kept as
tables (per-token weights and per-label priors).  Access lines are reduced to
their distinct payloads before scoring, so the hot symbol requested by a tenth
of all lines is scored once and the answer is joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilog.functions import access as A
from vigilog.functions.split import is_train
from vigilog.functions.text import tokens
from vigilog.operators import naive_bayes as nb
from vigilog.plans.common import one_per_line, table
from vigilog.session import fresh_dir

SPLIT_SEED = 42
TRAIN_PERCENT = 80


def labelled(rows: DataFrame) -> DataFrame:
    """The rows with a known label."""
    return rows.where(F.col("label").isin(nb.LABELS))


def corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All labelled training rows with a known label, repeats kept (they weigh in training)."""
    return labelled(table(spark, folder, "payload_corpus"))


def corpus_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows whose label is not one of the four classes."""
    rows = table(spark, folder, "payload_corpus")
    return rows.where(~F.col("label").isin(nb.LABELS) | F.col("label").isNull())


def payload_corpus_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled corpus as declared: ``sample_id, text, label``, repeats kept."""
    return corpus(spark, folder).select("sample_id", "text", "label")


def _with_split(rows: DataFrame) -> DataFrame:
    return rows.withColumn("is_train", is_train(SPLIT_SEED, F.col("sample_id"),
                                                train_percent=TRAIN_PERCENT))


def payload_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 80/20 train and hold-out assignment per distinct ``sample_id``."""
    ids = corpus(spark, folder).select("sample_id").distinct()
    return _with_split(ids)


def payload_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Word tokens of each distinct training payload, in text order, repeats kept."""
    rows = corpus(spark, folder).dropDuplicates(["sample_id"])
    return rows.select("sample_id", tokens(F.col("text")).alias("tokens"))


def payload_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tokens of the whole corpus, before any split."""
    return nb.vocabulary(corpus(spark, folder))


def payload_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each token in each distinct training payload."""
    rows = corpus(spark, folder).dropDuplicates(["sample_id"])
    occ = rows.select("sample_id", F.explode(tokens(F.col("text"))).alias("token"))
    return occ.groupBy("sample_id", "token").agg(F.count(F.lit(1)).alias("n"))


def corpus_counts(rows: DataFrame) -> DataFrame:
    """Token counts of the labelled rows on the training side of the split, vocabulary from all of them."""
    return nb.count_tokens(_with_split(labelled(rows)), F.col("is_train"))


def fit_attack_model(spark: SparkSession, folder: str) -> nb.NaiveBayesModel:
    """Fit the classifier from one stored table of counts, for which the corpus is read once."""
    counts, stored = corpus_counts(table(spark, folder, "payload_corpus")), fresh_dir(spark, "attack-counts")
    counts.write.parquet(stored)
    return nb.from_counts(spark.read.schema(counts.schema).parquet(stored))


def attack_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted weights: a prior row (null token) and one weight per vocabulary token, per label."""
    return fit_attack_model(spark, folder).long_form()


def payload_holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """True label, predicted label and winning score of each distinct held-out payload."""
    model = fit_attack_model(spark, folder)
    held = _with_split(corpus(spark, folder)).where(~F.col("is_train")) \
        .dropDuplicates(["sample_id"])
    scored = nb.score_texts(held, model, key_col="sample_id", text_col="text")
    return held.select("sample_id", "label").join(
        scored.select("sample_id", "predicted", "score"), "sample_id")


def attack_holdout_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out payloads for each pair of true and predicted label, repeats counting: 16 rows."""
    held = _with_split(corpus(spark, folder)).where(~F.col("is_train"))
    scored = nb.score_texts(held.dropDuplicates(["sample_id"]), fit_attack_model(spark, folder),
                            key_col="sample_id", text_col="text")
    found = held.join(scored, "sample_id").groupBy("label", "predicted").agg(F.count("*").alias("payloads"))
    labels = spark.createDataFrame([(a, b) for a in nb.LABELS for b in nb.LABELS], "label string, predicted string")
    return labels.join(found, ["label", "predicted"], "left").fillna(0, ["payloads"])


def attack_holdout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and support per class over the held-out rows (repeats counting)."""
    preds = payload_holdout_predictions(spark, folder).select("sample_id", "predicted")
    held = _with_split(corpus(spark, folder)).where(~F.col("is_train")).select("sample_id", "label")
    rows = held.join(preds, "sample_id")
    aggs = []
    for c in nb.LABELS:
        aggs += [F.count(F.when(F.col("label") == c, 1)).alias(f"sup_{c}"),
                 F.count(F.when(F.col("predicted") == c, 1)).alias(f"pred_{c}"),
                 F.count(F.when((F.col("label") == c) & (F.col("predicted") == c), 1))
                 .alias(f"ok_{c}")]
    totals = rows.agg(*aggs)
    per_label = totals.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("label"), F.col(f"sup_{c}").alias("support"),
                 F.col(f"pred_{c}").alias("predicted"), F.col(f"ok_{c}").alias("correct"))
        for c in nb.LABELS])).alias("r")).select("r.*")
    precision = F.try_divide(F.col("correct").cast("double"), F.col("predicted"))
    recall = F.try_divide(F.col("correct").cast("double"), F.col("support"))
    out = per_label.select("label", F.col("support").cast("bigint").alias("support"),
                           F.when(F.col("predicted") > 0, precision).alias("precision"),
                           F.when(F.col("support") > 0, recall).alias("recall"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    return out.withColumn("f1", f1)


def access_payloads(spark: SparkSession, folder: str, fields: Sequence[Column] = ()) -> DataFrame:
    """Distinct access lines with their decoded text and payload (null when there is none).

    Copies are dropped on the raw ``(line_id, value)`` first (a hash
    aggregate), then each line is decoded once.  The decoded row
    comes out of ``inline``, which no filter passes: the one that the inner join in
    :func:`classify_lines` implies would otherwise decode every line again at the scan.
    ``fields`` are further columns computed from the raw line and its ``file_id``.
    """
    kept = ["line_id", "file_id", "value"] if fields else ["line_id", "value"]
    lines = one_per_line(table(spark, folder, "access_log").select(*kept))
    cols = [F.col("line_id"), A.percent_decode(F.col("value")).alias("decoded"), *fields]
    return lines.select(F.inline(F.array(F.struct(*cols)))).withColumn(
        "payload", A.extract_payload(F.col("decoded")))


def classify_lines(lines: DataFrame, model: nb.NaiveBayesModel) -> DataFrame:
    """Add ``attack_type`` to rows with a ``payload``, scoring each distinct payload once.

    Rows whose payload is null are dropped by the inner join.
    """
    distinct = lines.select("payload").distinct()
    scored = nb.score_texts(distinct, model, key_col="payload", text_col="payload")
    return lines.join(scored.select("payload", F.col("predicted").alias("attack_type")), "payload")


def classified_access(spark: SparkSession, folder: str, fields: Sequence[Column] = ()) -> DataFrame:
    return classify_lines(access_payloads(spark, folder, fields),
                          fit_attack_model(spark, folder))


def classify_access_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Class of the payload of every access line that has one."""
    return classified_access(spark, folder).select("line_id", "payload", "attack_type")


def suspects_of(classified: DataFrame) -> DataFrame:
    """Distinct suspect lines (not normal) with their suspect-log annotation."""
    sus = classified.where(F.col("attack_type") != nb.NORMAL).select("decoded", "attack_type")
    sus = sus.dropDuplicates(["decoded", "attack_type"])
    return sus.withColumn("annotated", A.annotate_suspect(F.col("decoded"), F.col("attack_type")))


def attack_detection(spark: SparkSession, folder: str) -> DataFrame:
    """From the access log to distinct annotated suspect requests."""
    return suspects_of(classified_access(spark, folder))


def new_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Detected suspects whose decoded line the suspect log does not hold yet."""
    known = table(spark, folder, "suspect_log").select(F.col("value").alias("decoded"))
    return attack_detection(spark, folder).join(known, "decoded", "left_anti")


def attacks_by_client_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Suspect lines per client address, day of the logged time and attack type."""
    rows = classified_access(spark, folder, [A.client_ip(F.col("value")).alias("ip"),
                                              F.to_date(A.bracket_time(F.col("value"))).alias("day")]) \
        .select("line_id", "attack_type", "ip", "day")
    rows = rows.where(F.col("day").isNotNull() & (F.col("attack_type") != nb.NORMAL))
    return rows.groupBy("day", "ip", "attack_type").agg(F.count(F.lit(1)).alias("requests"))


# Reference SQL (DuckDB) for the corpus and model questions.

_TOKENS = r"regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')"
_TRAINS = "(('0x' || substr(md5('42:' || sample_id), 1, 8))::BIGINT % 100 < 80)"

_MODEL_CTES = f"""
WITH c AS (SELECT * FROM payload_corpus
           WHERE label IN ('normal_request', 'sql_injection', 'sql_injection_attempt', 'xss')),
tr AS (SELECT * FROM c WHERE {_TRAINS}),
vocab AS (SELECT DISTINCT unnest({_TOKENS}) AS token FROM c),
v AS (SELECT count(*) AS v FROM vocab),
n AS (SELECT count(*) AS n FROM tr),
pri AS (SELECT label, ln(count(*) / any_value(n.n)) AS prior FROM tr, n GROUP BY label),
occ AS (SELECT label, unnest({_TOKENS}) AS token FROM tr),
cnt AS (SELECT label, token, count(*) AS k FROM occ GROUP BY ALL),
tot AS (SELECT label, count(*) AS t FROM occ GROUP BY label),
w AS (SELECT pri.label, vocab.token,
             ln((coalesce(cnt.k, 0) + 1) / (coalesce(tot.t, 0) + v.v)) AS log_weight
      FROM pri CROSS JOIN vocab CROSS JOIN v LEFT JOIN tot ON tot.label = pri.label
      LEFT JOIN cnt ON cnt.label = pri.label AND cnt.token = vocab.token),
ho AS (SELECT sample_id, any_value(text) AS text, any_value(label) AS label
       FROM c WHERE NOT {_TRAINS} GROUP BY sample_id),
ho_tok AS (SELECT sample_id, unnest({_TOKENS}) AS token FROM ho),
ho_sum AS (SELECT t.sample_id, w.label, sum(w.log_weight) AS s
           FROM ho_tok t JOIN w ON w.token = t.token GROUP BY ALL),
ho_score AS (SELECT ho.sample_id, pri.label AS c,
                    round(pri.prior + coalesce(ho_sum.s, 0), 9) AS score
             FROM ho CROSS JOIN pri
             LEFT JOIN ho_sum ON ho_sum.sample_id = ho.sample_id AND ho_sum.label = pri.label),
ho_pred AS (SELECT sample_id, first(c ORDER BY score DESC, c ASC) AS predicted, max(score) AS score
            FROM ho_score GROUP BY sample_id)
"""

PAYLOAD_TOKENS_SQL = f"""
SELECT sample_id, {_TOKENS} AS tokens FROM
(SELECT sample_id, any_value(text) AS text FROM payload_corpus GROUP BY sample_id)
"""

PAYLOAD_VOCABULARY_SQL = f"SELECT DISTINCT unnest({_TOKENS}) AS token FROM payload_corpus"

PAYLOAD_TERM_COUNTS_SQL = f"""
SELECT sample_id, token, count(*) AS n FROM (
  SELECT sample_id, unnest({_TOKENS}) AS token FROM
  (SELECT sample_id, any_value(text) AS text FROM payload_corpus GROUP BY sample_id))
GROUP BY ALL
"""

PAYLOAD_SPLIT_SQL = f"SELECT DISTINCT sample_id, {_TRAINS} AS is_train FROM payload_corpus"

ATTACK_MODEL_SQL = _MODEL_CTES + """
SELECT label, NULL::VARCHAR AS token, prior AS log_weight FROM pri
UNION ALL SELECT label, token, log_weight FROM w
"""

PAYLOAD_HOLDOUT_PREDICTIONS_SQL = _MODEL_CTES + """
SELECT ho.sample_id, ho.label, p.predicted, p.score FROM ho JOIN ho_pred p USING (sample_id)
"""

ATTACK_HOLDOUT_REPORT_SQL = _MODEL_CTES + """,
rows AS (SELECT c.label, p.predicted FROM c JOIN ho_pred p USING (sample_id)),
labels AS (SELECT unnest(['normal_request', 'sql_injection', 'sql_injection_attempt', 'xss']) AS label),
m AS (SELECT l.label,
             (SELECT count(*) FROM rows r WHERE r.label = l.label) AS support,
             (SELECT count(*) FROM rows r WHERE r.predicted = l.label) AS npred,
             (SELECT count(*) FROM rows r WHERE r.label = l.label AND r.predicted = l.label) AS ok
      FROM labels l),
pr AS (SELECT label, support,
              CASE WHEN npred > 0 THEN ok / npred END AS precision,
              CASE WHEN support > 0 THEN ok / support END AS recall FROM m)
SELECT label, support, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM pr
"""


def suspect_attack_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each attack type among distinct suspects per day of the logged time.

    Watches the attack mix shift: ``day, attack_type, suspects, share`` where
    share is the type's fraction of that day's distinct suspects.
    """
    sus = attack_detection(spark, folder).withColumn(
        "day", F.to_date(A.bracket_time(F.col("decoded"))))
    per = sus.where(F.col("day").isNotNull()).groupBy("day", "attack_type") \
             .agg(F.count(F.lit(1)).alias("suspects"))
    day_total = F.sum("suspects").over(Window.partitionBy("day"))
    return per.withColumn("share", F.col("suspects") / day_total)
