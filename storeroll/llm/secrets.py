"""Secrets in texts: candidate strings judged by a random forest trained on labelled findings.

Any long run of letters and digits is a candidate, and so is whatever follows
a word like password. What tells a secret from a word, a card number or an
identifier is its length, how often it changes between kinds of characters,
how much of it is made of letter sequences that the corpus's own words use,
and which words and which path stand around it. All steps are DataFrame
expressions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeroll.sources.fs import new_work_dir, stored

#: From this length on a run is a candidate wherever it stands.
LEAST_CHARS = 16
#: Words before a value of any length that may be a secret.
PASSWORDS = ("password", "passwd", "pwd", "passphrase")
TELLING = (*PASSWORDS, "token", "secret", "key", "api_key", "apikey", "access_key", "secret_key", "auth_token", "access_token", "credential")
#: Forms of credentials that services give out: cloud access keys, tokens of code hosts and chat, map and payment keys, signed web tokens.
KNOWN_FORMS = (
    r"^(AKIA|ASIA)[0-9A-Z]{16}$"
    r"|^gh[pousr]_[0-9A-Za-z]{36}$"
    r"|^glpat-[0-9A-Za-z_-]{20}$"
    r"|^xox[abprs]-[0-9A-Za-z-]{10,}$"
    r"|^AIza[0-9A-Za-z_-]{35}$"
    r"|^[rs]k_live_[0-9A-Za-z]{24,}$"
    r"|^eyJ[0-9A-Za-z_-]{10,}$"
)
#: Labelled findings that the forest is trained on, at most; half of them secrets where there are enough.
TRAINING_ROWS = 20_000
#: Share of all texts in which a letter sequence must occur to count as usual, and the least number of them.
USUAL_SHARE, USUAL_TEXTS = 0.001, 3

_BREAK = r"[^\p{L}\p{N}+/_\-]+"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: What stands around a finding: the words before and after it, and the path of its document.
AROUND = ["before", "after", "path"]
FEATURES = ["n_chars", "changes", "digits", "coverage", *(f"{name}_chance" for name in AROUND)]
#: Parts of the labelled findings; the forest learns from each part with chances that the others gave.
FOLDS = 5


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """(doc_id, place, finding, before, after, path): each run of at least LEAST_CHARS letters and digits, and any after a word of TELLING.

    ``place`` counts the words of the text from 0; ``before`` and
    ``after`` are the words next to it in lower case, empty at the ends of a text; ``path`` is the named column.
    """
    words = docs.select("doc_id", F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), F.split("text", _BREAK).alias("words"))
    told = lambda i: F.coalesce(F.lower(F.get("words", i - 1)).isin(*TELLING), F.lit(False))
    long = F.filter(
        F.transform("words", lambda word, i: F.struct(i.alias("place"), word.alias("finding"))),
        lambda x: (F.length(x.finding) >= LEAST_CHARS) | (told(x.place) & (x.finding != "")),
    )
    found = words.select("doc_id", "path", "words", F.explode(long).alias("x"))
    word = lambda i: F.coalesce(F.lower(F.get("words", i)), F.lit(""))
    return found.select(
        "doc_id",
        F.col("x.place").cast("bigint").alias("place"),
        "x.finding",
        word(F.col("x.place") - 1).alias("before"),
        word(F.col("x.place") + 1).alias("after"),
        "path",
    )


def _sequence_number(text: Column, i: Column) -> Column:
    """The number of the three ASCII letters of ``text`` from place ``i`` on, or null."""
    letter = lambda k: F.ascii(F.substring(text, i + k, F.lit(1))) - ord("a")
    return letter(0) * 676 + letter(1) * 26 + letter(2)


def label_findings(found: DataFrame) -> DataFrame:
    """``found``, rows of :func:`candidates`, with ``secret``: true or false where a simple rule can tell, else null.

    Values of a known form are secrets, and so are those of letters and digits
    after a telling word. Numbers are not, and neither are plain words, except
    that a word after one like password may well be one.
    """
    mixed = F.col("finding").rlike(r"\p{L}") & F.col("finding").rlike(r"\d")
    secret = F.col("finding").rlike(KNOWN_FORMS) | (F.col("before").isin(*TELLING) & mixed)
    harmless = F.col("finding").rlike(r"^[\d/_+-]+$") | (F.col("finding").rlike(r"^[\p{L}/_+-]+$") & ~F.col("before").isin(*PASSWORDS))
    return found.withColumn("secret", F.when(secret, True).when(harmless, False))


def usual_sequences(docs: DataFrame) -> list[int]:
    """Which of the 26 ** 3 sequences of three letters occur in a USUAL_SHARE of all texts or more, as bits of 64-bit numbers.

    Only whole words of letters count, so the letters within secrets don't make their own sequences usual.
    """
    words = F.array_distinct(F.filter(F.split(F.lower("text"), _BREAK), lambda word: word.rlike(f"^[a-z]{{3,{LEAST_CHARS - 1}}}$")))
    least = max(USUAL_TEXTS, USUAL_SHARE * docs.count())
    words = docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    numbers = F.transform(F.sequence(F.lit(1), F.length("word") - 2), lambda i: _sequence_number(F.col("word"), i))
    sequences = words.select(F.explode(F.array_distinct(numbers)).alias("number"), "n").groupBy("number").agg(F.sum("n").alias("n"))
    bits = [0] * (len(_LETTERS) ** 3 // 64 + 1)
    for row in sequences.where(F.col("n") >= least).collect():  # 17,576 rows at most
        bits[row.number // 64] |= 1 << row.number % 64
    return [x - (1 << 64) if x >> 63 else x for x in bits]


def _described(found: DataFrame, usual: list[int]) -> DataFrame:
    """``found`` with the features that depend on the finding alone."""
    n = F.length("finding")
    changes = r"(?<=\d)(?=\p{L})|(?<=\p{L})(?=\d)|(?<=\p{Ll})(?=\p{Lu})"
    table = F.array(*map(F.lit, usual))
    lower = F.lower("finding")

    known = F.transform(
        F.filter(F.sequence(F.lit(1), n - 2), lambda i: F.substring(lower, i, F.lit(3)).rlike("^[a-z]{3}$")),
        lambda i: F.getbit(
            F.element_at(table, (F.floor(_sequence_number(lower, i) / 64) + 1).cast("int")),
            F.pmod(_sequence_number(lower, i), F.lit(64)),
        ).cast("int"),
    )
    return found.select(
        "*",
        n.cast("double").alias("n_chars"),
        (F.regexp_count("finding", F.lit(changes)) / n).alias("changes"),
        (F.regexp_count("finding", F.lit(r"\d")) / n).alias("digits"),
        (F.aggregate(known, F.lit(0), lambda total, x: total + x) / n).alias("coverage"),
    )


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def _chance(secrets: Column, findings: Column) -> Column:
    """The share of secrets, drawn towards one half where there are few findings."""
    return (secrets + 1) / (findings + 2)


class SecretModel:
    """What labelled findings teach: how telling each neighbouring word and path is, and a forest over all features."""

    def __init__(self, labelled: DataFrame, usual: list[int], rows: int = TRAINING_ROWS, seed: int = 1):
        """``labelled``: rows of :func:`candidates` with a boolean ``secret``; those where it is null are not used."""
        order = [F.xxhash64("finding", "doc_id", "place"), "finding", "doc_id", "place"]
        sample = labelled.where("secret").orderBy(*order).limit(rows // 2).unionByName(labelled.where("NOT secret").orderBy(*order).limit(rows // 2))
        self._usual = usual
        sample = sample.withColumns({"label": F.col("secret").cast("double"), "fold": F.pmod(F.xxhash64("finding"), F.lit(FOLDS))})
        sample = stored(_described(sample, usual), "labelled-findings")
        self.trained = sample.select("secret").distinct().count() == 2
        if not self.trained:
            return
        total, count = F.sum("label"), F.count(F.lit(1))
        self._chances = {name: sample.groupBy(name).agg(_chance(total, count).alias(f"{name}_chance")) for name in AROUND}
        others = {}
        for name in AROUND:
            every, own = Window.partitionBy(name), Window.partitionBy(name, "fold")
            others[f"{name}_chance"] = _chance(total.over(every) - total.over(own), count.over(every) - count.over(own))
        forest = RandomForestClassifier(labelCol="label", numTrees=30, maxDepth=6, seed=seed)
        # A fitted forest keeps its training summary and with it the Spark session, which can't always be sent to tasks; a loaded one doesn't.
        path = new_work_dir(sample.sparkSession, "secret-forest")
        forest.fit(_assembled(sample.withColumns(others))).write().save(path)
        self._forest = RandomForestClassificationModel.load(path)

    def _with_chances(self, rows: DataFrame) -> DataFrame:
        """With the chances of words and path; 0.5 for those that no labelled finding had. The tables are bounded by the sample."""
        for name, chances in self._chances.items():
            rows = rows.join(F.broadcast(chances), name, "left")
        return rows.fillna(0.5, [f"{name}_chance" for name in AROUND])

    def judge(self, found: DataFrame) -> DataFrame:
        """(doc_id, place, finding, chance) for rows of :func:`candidates`; without two kinds of labels every chance is 0.5."""
        if not self.trained:
            return found.select("doc_id", "place", "finding", F.lit(0.5).alias("chance"))
        judged = self._forest.transform(_assembled(self._with_chances(_described(found, self._usual))))
        return judged.select("doc_id", "place", "finding", vector_to_array("probability")[1].alias("chance"))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, path: str = "source", rows: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, place, finding, chance) for the candidates in ``docs`` (doc_id, text, path) that the model takes for secrets.

    ``labelled`` has rows of :func:`candidates` with a boolean ``secret``;
    without it :func:`label_findings` labels those of ``docs``. A candidate is
    returned when its chance is above one half, so without labels of both
    kinds nothing is. Null and empty texts have no candidates, a null path
    reads as an empty one, and repeated rows are answered row by row.
    """
    found = stored(candidates(docs, path), "secret-candidates")
    model = SecretModel(label_findings(found) if labelled is None else labelled, usual_sequences(docs), rows)
    return model.judge(found).where("chance > 0.5")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the documents hold of passwords, keys and tokens."""
    return find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
