"""Medical pairs among rows without a domain label, told apart by what the text of
the labelled rows teaches (logistic regression over hashed words)."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bitext.functions.tokens13a import lower_tokens, tokenize_13a
from bitext.operators.corpus import MEDICAL
from bitext.operators.upsert import upsert_corpus
from bitext.sources.store import stored
from bitext.sources.tables import read_table

#: Places that words are hashed to; the model has one weight for each.
FEATURES = 1 << 18


def words(text: str) -> Column:
    return lower_tokens(tokenize_13a(F.coalesce(text, F.lit(""))))


def features(en: str, ko: str) -> Column:
    """The ``words`` of both sides, and the first two characters of Korean ones, which
    mostly lack the particles at their ends."""

    def marked(mark: str, found: Column | str) -> Column:
        return F.transform(found, lambda w: F.concat(F.lit(mark), w))

    stems = F.transform(ko, lambda w: F.substring(w, 1, 2))
    return F.concat(marked("en ", en), marked("ko ", ko), marked("stem ", stems))


def medical_chances(rows: DataFrame, label: str = MEDICAL) -> DataFrame:
    """The rows of ``rows`` (sn, domain, en, ko) without a domain, with the
    ``probability`` that they are medical and whether it is at least one half.

    Both are null for rows without a letter, and for all if no row has a domain.
    The features are written once, as training and judging read them several times."""
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="features")
    split = rows.select("sn", "domain", "en", "ko", words("en").alias("_en"), words("ko").alias("_ko"))
    hashed = hashing.transform(split.withColumn("words", features("_en", "_ko")))
    prepared = stored(hashed.select("sn", "domain", "en", "ko", "features"), "medical_features")
    labelled = prepared.where("domain is not null").select("features", F.col("domain").contains(label).cast("double").alias("label"))
    unknown = prepared.where("domain is null")
    if labelled.isEmpty():
        chance = F.lit(None).cast("double")
    else:
        model = LogisticRegression(regParam=0.001, maxIter=50).fit(labelled)
        unknown = model.transform(unknown)
        chance = vector_to_array("probability")[1]
    letters = F.concat_ws(" ", "en", "ko").rlike(r"\p{L}")
    found = unknown.select("sn", F.col("en").alias("input"), F.col("ko").alias("output"), F.when(letters, chance).alias("probability"))
    return found.withColumn("medical", F.col("probability") >= 0.5)


def recover_medical_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge the current corpus rows that were delivered without a domain."""
    return medical_chances(upsert_corpus(read_table(spark, source_dir, "corpus_rows")))
