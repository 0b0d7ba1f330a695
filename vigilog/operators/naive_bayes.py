"""Multinomial naive Bayes over word tokens, fitted and applied with Spark aggregates.

Model, for the labels present in training:

    prior(c)    = ln(N_c / N)                        (priors are not smoothed)
    weight(c,t) = ln((cnt(c,t) + 1) / (tot(c) + V))  (add-one smoothing)
    score(c)    = prior(c) + sum over known tokens t of n_t * weight(c,t)

``V`` is the size of the vocabulary of the whole corpus, taken before the
split; tokens outside it are ignored.  The predicted label is the one with the
greatest score rounded to 9 places, ties going to the smaller label, so a
text with no known token gets the largest prior.

All of it follows from one table of counts by token and label, which batches of
rows can be added to; fitting reads the rows once.

The fitted model is a table with one row per vocabulary token and one weight
column per label, plus a small table of per-label priors.  Scoring explodes
each text's tokens, joins them to the weight table on the token and sums per
text: a shuffle join whose hot tokens AQE splits, or a broadcast once the
measured table is small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilog.functions.text import tokens

# The four request classes, in byte order (ties go to the earlier one).
LABELS = ["normal_request", "sql_injection", "sql_injection_attempt", "xss"]
NORMAL = "normal_request"
SCORE_DECIMALS = 9


def _wcol(label: str) -> str:
    return f"w_{label}"


@dataclass
class NaiveBayesModel:
    """``weights``: token plus one ``w_<label>`` column each; ``priors``: label, log_prior, n."""

    weights: DataFrame
    priors: DataFrame

    def prior(self, label: str) -> Column:
        return self.priors.where(F.col("label") == label).agg(F.max("log_prior")).scalar()

    def long_form(self) -> DataFrame:
        """``label, token, log_weight`` rows: a null-token prior row per label, then its weights."""
        prior_rows = self.priors.select("label", F.lit(None).cast("string").alias("token"),
                                        F.col("log_prior").alias("log_weight"))
        stacked = self.weights.select(
            "token",
            F.explode(F.array(*[F.struct(F.lit(c).alias("label"), F.col(_wcol(c)).alias("w"))
                                for c in LABELS])).alias("_lw"))
        weight_rows = stacked.select(F.col("_lw.label").alias("label"), "token",
                                     F.col("_lw.w").alias("log_weight")) \
                             .where(F.col("log_weight").isNotNull())
        return prior_rows.unionByName(weight_rows)


def vocabulary(corpus: DataFrame, text_col: str = "text") -> DataFrame:
    """Distinct tokens over all texts of the corpus, whatever their label or split."""
    return corpus.select(F.explode(tokens(F.col(text_col))).alias("token")).distinct()


def count_tokens(rows: DataFrame, trains: Column, *, text_col: str = "text", label_col: str = "label") -> DataFrame:
    """Occurrences of each token per label in the rows that train, repeats counting: ``token, n_<label>``.

    The row with a null token counts the training rows themselves.  Tokens of other rows have a
    row as well, since they belong to the vocabulary.  Works on a table and on a stream.
    """
    row_itself = F.array(F.lit(None).cast("string"))
    found = rows.select(F.when(trains, F.col(label_col)).alias("label"), F.explode(F.concat(
        row_itself, F.coalesce(tokens(F.col(text_col)), F.array().cast("array<string>")))).alias("token"))
    return found.groupBy("token").agg(*[F.count(F.when(F.col("label") == c, 1)).alias(f"n_{c}") for c in LABELS])


def from_counts(counts: DataFrame) -> NaiveBayesModel:
    """The model that :func:`count_tokens` amounts to; ``counts`` should be a stored table, as it is read often."""
    by_label = {c: F.col(f"n_{c}") for c in LABELS}
    words, rows = counts.where(F.col("token").isNotNull()), counts.where(F.col("token").isNull())
    totals = words.agg(F.count("*").alias("size"), *[F.sum(n).alias(c) for c, n in by_label.items()])
    trained = rows.agg(*[F.max(n).alias(c) for c, n in by_label.items()])
    priors = rows.select(sum(by_label.values()).alias("all"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("label"), n.alias("n")) for c, n in by_label.items()]))).where("n > 0")
    size = totals.select("size").scalar()
    weights = words.select("token", *[
        F.when(trained.select(c).scalar() > 0, F.log((n + 1) / (totals.select(c).scalar() + size))).alias(_wcol(c))
        for c, n in by_label.items()])
    return NaiveBayesModel(weights, priors.select("label", F.log(F.col("n") / F.col("all")).alias("log_prior"), "n"))


def score_texts(texts: DataFrame, model: NaiveBayesModel, *, key_col: str,
                text_col: str) -> DataFrame:
    """``key_col, predicted, score`` per distinct key, plus ``s_<label>`` rounded scores.

    Keys should be distinct texts (or ids of distinct texts): scoring repeated
    texts once and joining the answer back is how hot payloads stay cheap.
    """
    occ = texts.select(key_col, F.explode_outer(tokens(F.col(text_col))).alias("token"))
    joined = occ.join(model.weights, "token", "left")
    sums = joined.groupBy(key_col).agg(*[F.sum(_wcol(c)).alias(f"_sum_{c}") for c in LABELS])
    scored = sums.select(key_col, *[
        F.round(model.prior(c) + F.coalesce(F.col(f"_sum_{c}"), F.lit(0.0)),
                SCORE_DECIMALS).alias(f"s_{c}") for c in LABELS])
    best = F.greatest(*[F.col(f"s_{c}") for c in LABELS])
    pick = F.lit(None).cast("string")
    for c in reversed(LABELS):
        pick = F.when(F.col(f"s_{c}") == best, F.lit(c)).otherwise(pick)
    return scored.withColumn("score", best).withColumn("predicted", pick)
