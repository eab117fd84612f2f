"""Finds secrets in texts and removes false positives with a random forest.

Candidates are runs of at least 16 key characters that hold a digit, keys of a
known format, and whatever is assigned to a credential's name, of any length and
alphabet. Each is described by its length, the changes between character classes,
how much of it common words cover, its path, and the words before it. The forest
learns from labelled findings; by default those whose surroundings settle the
matter label themselves. A known key format is a secret whatever stands before
it, and so is a value assigned to a credential's name unless it reads as a
placeholder, a reference or plain words. Values with no such name near them are
false positives, and the forest decides the rest.

Defined results for odd input: null and empty texts have no candidates; a value
that occurs again is a finding again; when the findings hold a single label,
every unsettled candidate gets the verdict of the credential name before it; an
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import bound, read_table, words_of
from ledgerline.session import materialize

MIN_LENGTH = 16
DICTIONARY_WORDS = 2000
# The forest is fitted on at most so many labelled findings of each label.
TRAINING_FINDINGS = 10_000
REDACTED = "[REDACTED]"

# Web tokens and mail keys have parts joined by dots.
_VALUE = (r"eyJ[\w-]{10,}\.[\w-]{10,}\.[\w-]*|SG\.[\w-]{16,}\.[\w-]{16,}|"
          rf"[A-Za-z0-9+/_-]{{{MIN_LENGTH},}}={{0,2}}")
_KNOWN_KEY = (r"(?<![A-Za-z0-9])(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[opsur]_[A-Za-z0-9]{36,}|github_pat_\w{22,}|"
              r"glpat-[\w-]{20,}|xox[abeoprs]-[\w-]{10,}|sk-[\w-]{20,}|[rs]k_(?:live|test)_\w{16,}|AIza[\w-]{35}|"
              r"npm_\w{36}|hf_\w{34}|SG\.[\w-]{16,}\.[\w-]{16,}|eyJ[\w-]{10,}\.[\w-]{10,}\.[\w-]*)(?![A-Za-z0-9])")
_KEY_BLOCK = "PRIVATE KEY-----"
# A credential's name with its sign of assignment and opening quote, then the value up to the closing quote
# or, without quotes, to the end of the word. A private key's block counts as assigned to its first line.
_ASSIGNMENT = (
    r"((?i:secret|token|passw(?:or)?d|passphrase|pwd|(?:api|access|private)[ _-]?key|credentials?)"
    r"(?:[A-Z0-9_-][\w-]*+)?[\\\"'`\]]{0,3}[ \t]*+(?::=|=>|={1,3}|:)[ \t]*+(?:\\?[\"'`])?"
    rf"|-----BEGIN [A-Z ]{{0,30}}{_KEY_BLOCK})"
    rf"((?<={_KEY_BLOCK})(?s:.+?)(?=\s*(?:-----END|\z))"
    r"|(?<=\\[\"'`])(?!\\)[^\n]+?(?=\\[\"'`])"
    + "".join(rf"|(?<={q})(?!{q})[^\n]+?(?=(?<!\\){q}|\n|\z)" for q in "\"'`")
    + r"|(?<![\"'`])[^\s\"'`,;]\S*?(?=[,;.)\]}\"'`]*(?:\s|\z)))")
# Nothing, a type, a template's gap, a call or look-up, a web address without a login, or a path.
_NO_VALUE = (r"(?i)^(?:none|null|nil|undefined|true|false|str|string|bytes|int|bool|x+|\*+|\.+)$|^[\[<{$%]|"
             r"^[a-z_][\w.]*[(\[]|^https?://[^@]*$|^\.{0,2}/")
_CREDENTIAL = r"(?i)secret|token|passw|passphrase|pwd|api.?key|access.?key|private.?key|credential|bearer"
_IDENTIFIER = r"(?i)commit|sha-?\d|md5|digest|checksum|uuid|hash|version|revision|order|card"
_ASSIGNED = r"[=:]\s*[\"'`]?$"
_TEST_PATH = r"(?i)test|example|sample|mock|fixture"

FEATURES = ["length", "transition_share", "digit_share", "distinct_characters", "dictionary_share",
            "test_path", "slashes", "credential_near", "identifier_near", "assigned", "known_format"]


def common_words(docs: DataFrame) -> list[str]:
    """The words of four to twelve letters that most documents hold, at most ``DICTIONARY_WORDS``."""
    held = F.array_distinct(F.filter(words_of(F.lower("text")), lambda w: F.length(w).between(4, 12)))
    counts = docs.select(F.explode(held).alias("word")).groupBy("word").count().where("count > 1")
    top = counts.where(F.col("word").rlike(r"^\p{L}+$")).orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    return [row["word"] for row in top.collect()]


def assigned_values(docs: DataFrame) -> DataFrame:
    """One row per value assigned to a credential's name; ``before`` is the name as written."""
    part = lambda text, n: F.regexp_extract(text, _ASSIGNMENT, n)

    def add(done: Column, piece: Column) -> Column:
        # A piece ends with a value, so one that starts without white space goes on with the same word.
        joined = ((done["words"] > 0) & piece.rlike(r"^\S")).cast("int")
        words = done["words"] + F.size(words_of(piece)) - joined
        found = F.struct((words - F.size(words_of(part(piece, 2)))).alias("word_index"),
                         part(piece, 2).alias("value"), part(piece, 1).alias("before"))
        return F.struct(words.alias("words"), F.concat(done["found"], F.array(found)).alias("found"))

    start = F.struct(F.lit(0).alias("words"), F.array().cast(
        "array<struct<word_index:int,value:string,before:string>>").alias("found"))
    # The rest after the last value is a piece too; else the search would start again at each of its characters.
    pieces = F.regexp_extract_all("text", F.lit(rf"(?s:.*?)(?:{_ASSIGNMENT}|\z)"), F.lit(0))
    return (docs.where(F.col("text").rlike(_ASSIGNMENT))
            .select("doc_id", F.col("source").alias("path"),
                    F.explode(F.aggregate(pieces, start, add, lambda done: done["found"])).alias("f"))
            .select("doc_id", "path", "f.*").where("value <> ''"))


def candidates(docs: DataFrame) -> DataFrame:
    """One row per candidate: its document, path, word position, value and the text before it."""
    def long_words(words: Column) -> Column:
        found = F.transform(words, lambda w, i: F.when((F.length(w) >= MIN_LENGTH) & w.rlike(_VALUE), F.struct(
            i.alias("word_index"), w.alias("word"),
            F.concat_ws(" ", F.get(words, i - 3), F.get(words, i - 2), F.get(words, i - 1)).alias("before"))))
        return F.array_compact(found)

    words = docs.select("doc_id", F.col("source").alias("path"),
                        F.explode(bound(words_of(F.col("text")), long_words)).alias("w"))
    values = words.select("doc_id", "path", "w.*", F.explode(F.regexp_extract_all("w.word", F.lit(_VALUE), F.lit(0))).alias("value"))
    is_key = F.col("value").rlike("[0-9]") | F.col("value").rlike(_KNOWN_KEY)
    keys = values.where(is_key).select(
        "doc_id", "path", "word_index", "value",
        F.concat_ws(" ", "before", F.expr("substring_index(word, value, 1)")).alias("before"))
    return keys.unionByName(assigned_values(docs).where(~(F.col("value").rlike(f"^(?:{_VALUE})$") & is_key)))


def describe(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """The features of every candidate."""
    value, before = F.col("value"), F.coalesce("before", F.lit(""))
    length = F.length(value)
    changes = r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])"
    runs = F.regexp_extract_all(F.lower(value), F.lit("[a-z]{4,}"), F.lit(0))
    known = F.filter(runs, lambda run: run.isin(dictionary)) if dictionary else F.array().cast("array<string>")
    numbers = {
        "length": length,
        "transition_share": F.regexp_count(value, F.lit(changes)) / length,
        "digit_share": F.regexp_count(value, F.lit("[0-9]")) / length,
        "distinct_characters": F.size(F.array_distinct(F.split(value, ""))),
        "dictionary_share": F.length(F.array_join(known, "")) / length,
        "test_path": F.coalesce(F.col("path").rlike(_TEST_PATH), F.lit(False)),
        "slashes": F.regexp_count(value, F.lit("/")),
        "credential_near": before.rlike(_CREDENTIAL),
        "identifier_near": before.rlike(_IDENTIFIER),
        "assigned": before.rlike(_ASSIGNED),
        "known_format": value.rlike(_KNOWN_KEY) | before.endswith(_KEY_BLOCK),
    }
    return found.withColumns({name: column.cast("double") for name, column in numbers.items()})


def label_by_surroundings(described: DataFrame) -> DataFrame:
    """Add ``label``: 1 for a secret, 0 for a false positive, null where the surroundings leave it open."""
    value, named, assigned = F.col("value"), F.col("credential_near") == 1, F.col("assigned") == 1
    wordy, quoted = F.col("dictionary_share") > 0.3, F.col("before").rlike("[\"'`]$")
    letters = value.rlike(r"^[\p{L}\s]+$")
    label = (F.when(F.col("known_format") == 1, 1.0)
             .when(~named | (F.col("test_path") == 1), 0.0)
             .when(assigned & (value.rlike(_NO_VALUE) | (letters & wordy & ~quoted)), 0.0)
             .when(assigned & (quoted | ~letters) & (F.col("digit_share") < 1), 1.0)
             .when(~assigned & wordy, 0.0))
    return described.withColumn("label", label)


def scan(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """Every candidate with its score and verdict.

    ``findings`` may hold triaged findings: value, before, path and label.
    """
    dictionary = common_words(docs)
    described = materialize(label_by_surroundings(describe(candidates(docs), dictionary)), "secret-candidates")
    settled = F.col("label") if findings is None else F.when(F.col("known_format") == 1, 1.0)
    labelled = (described if findings is None else describe(findings, dictionary)).where("label IS NOT NULL").select(*FEATURES, "label", F.xxhash64("value").alias("mixed"))
    sample = None
    for label in (0.0, 1.0):
        part = labelled.where(F.col("label") == label).orderBy("mixed").limit(TRAINING_FINDINGS)
        sample = part if sample is None else sample.unionByName(part)
    sample = materialize(sample, "secret-training")
    if sample.select("label").distinct().count() < 2:
        verdict = F.coalesce(settled, "credential_near")
        return described.withColumns({"score": verdict, "is_secret": verdict == 1}).drop("label")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=7).fit(assembler.transform(sample))
    scored = forest.transform(assembler.transform(described))
    score = vector_to_array("probability")[1]
    # A few settled secrets among many false positives would be outvoted.
    secret = (score >= 0.5) | F.coalesce(settled == 1, F.lit(False))
    return scored.withColumns({"score": score, "is_secret": secret}).select(
        *described.drop("label").columns, "score", "is_secret")


def redact(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """The documents with every secret's value replaced; other columns stay as they are.

    A value shorter than ``MIN_LENGTH`` may also be an ordinary word, so it is
    replaced only where it is assigned to its name.
    """
    name = F.when(F.length("value") < MIN_LENGTH, F.col("before")).otherwise("")
    secrets = scan(docs, findings).where("is_secret").groupBy("doc_id").agg(
        F.collect_set(F.struct(F.length("value").alias("n"), F.col("value").alias("v"), name.alias("name"))).alias("_values"))
    # Longer values first, so that a value inside another leaves no rest behind.
    clean = F.aggregate(F.reverse(F.array_sort("_values")), F.col("text"), lambda text, s: F.replace(
        text, F.concat(s["name"], s["v"]), F.concat(s["name"], F.lit(REDACTED))))
    return (docs.join(secrets, "doc_id", "left")
            .withColumn("text", F.when(F.col("_values").isNull(), F.col("text")).otherwise(clean))
            .select(*docs.columns))


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All candidates of the documents; values appear as digests only."""
    return scan(read_table(spark, data_dir, "documents")).select(
        "doc_id", "word_index", F.sha2("value", 256).alias("value_sha256"), *FEATURES, "score", "is_secret")
