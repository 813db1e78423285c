"""Secret scans: find candidate strings, and remove false positives with a random forest.

A candidate is a run of letters, digits and ``+/_-`` of some length that holds a digit, the whole
value after a credential's name, or the body of a private key. The forest judges it by its length, the transitions between kinds of characters, the share covered
by dictionary words, the path it was found in, and the words around it. All steps are Spark SQL
functions and MLlib, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.columns import apart_from
from ordersight.llm.saved import saved

MIN_LENGTH = 12
CONTEXT = 40
TOKEN = rf"(?<![A-Za-z0-9+/_\-])(?=[A-Za-z+/_\-]*[0-9])[A-Za-z0-9+/_\-]{{{MIN_LENGTH},}}"
#: The whole body of a private key, with the headers of an encrypted one.
KEY_BODY = (r"(?<=PRIVATE KEY-----[\s\\nr]{0,4})(?<!\\)(?=[A-Za-z0-9+/])(?:Proc-Type[^\r\n]*\s{1,2}DEK-Info[^\r\n]*\s{1,4})?"
            r"[A-Za-z0-9+/=\s\\]{16,}(?=-----END)")
#: A credential's name, with what may follow it in a longer name, and the sign before its value.
NAME = (r"(?i:passw(?:or)?d|passphrase|pwd|secret|token|(?:api|access|private|secret)[_ -]?key|auth(?:orization)?|credential)"
        r"(?:[sS]|[_.-][A-Za-z0-9_.-]{0,20})?[\"'\]]{0,2}[ \t]{0,4}(?:=>|:=|==?|:)[ \t]{0,4}")
SCHEME = r"(?i:(?:bearer|basic)[ \t]{1,4})"
#: The whole quoted or unbroken value after a credential's name, whatever its characters. The short first
#: condition spares most places the long look back.
VALUE = (r"""(?<=[\s=:>"'])(?=[^\s=:>"'])(?<=[=:>"'][ \t]{0,4}|(?i:bearer|basic)[ \t]{1,4})(?!"""
         rf"""{SCHEME}\S)(?:(?<={NAME}"{SCHEME}?)[^"\\\r\n]*+(?:\\.[^"\\\r\n]*+){{0,50}}+(?=")"""
         rf"""|(?<={NAME}'{SCHEME}?)[^'\\\r\n]*+(?:\\.[^'\\\r\n]*+){{0,50}}+(?=')"""
         rf"""|(?<={NAME}["']?{SCHEME}?)\S*[^\s"',;])""")
CANDIDATE = f"{KEY_BODY}|{VALUE}|{TOKEN}"
#: The forest is fitted to about this many distinct findings of each label at most.
FIT_FINDINGS = 50_000
TREES, DEPTH, SEED = 20, 6, 7
REPLACEMENT = "[SECRET]"

#: Words that occur in identifiers, file names and slugs, but hardly in keys.
DICTIONARY = ("account", "address", "data", "date", "default", "error", "event", "example", "file", "group", "image",
              "index", "item", "license", "message", "model", "name", "order", "page", "path", "public", "report",
              "sample", "section", "table", "test", "time", "type", "user", "value", "version")
CREDENTIAL = r"(?i)(passw(or)?d|pwd|secret|token|(api|access|private|secret)[_ -]?key|_key\b|\bauth(orization)?\b|bearer|credential)"
IDENTIFIER = r"(?i)(sha\d*|md5|digest|checksum|commit|etag|uuid|invoice|phone|card|isbn|serial)"
TEST_PATH = r"(?i)(test|example|sample|fixture|doc|mock)"
#: Formats that issuers reserve for live keys.
ISSUED = (r"^(AKIA|ASIA)[0-9A-Z]{16}$|^gh[pousr]_[0-9A-Za-z]{36}$|^xox[abp]-[0-9A-Za-z-]{10,}$|^[sr]k_live_[0-9A-Za-z]{10,}$"
          r"|^AIza[0-9A-Za-z_-]{35}$")
#: What stands right before a value that is certainly a credential.
ASSIGNED = rf"""{NAME}["']?{SCHEME}?$|(?i:\bbearer[ \t]{{1,4}})$|PRIVATE KEY-----(\s|\\[nr])*$"""
#: Strings that are no secrets whatever their length: UUIDs, numbers such as those of cards, and paths or slugs of plain words.
UUID = r"^(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})$"
NUMBER = r"^[0-9+/_-]+$"
WORDS = r"^[/_-]?[A-Z]?[a-z]{2,}([/_-]([A-Z]?[a-z]+|[0-9]{1,4}))+[/_-]?$"
#: Values that stand for a credential in code and forms, and words that begin a sentence about one.
PLACEHOLDER = (r"^(?i:null|none|nil|true|false|undefined|required|optional|string|str|changeme|x+|\*+|\.+|a|an|the|this|that|these|it|is|"
               r"are|if|to|of|in|on|for|and|or|not|no|you|your|we|how|what|when|why|which|must|should|can|use|enter|see)[.,)}\]]*$"
               r"|^[$<{%\[(]|^(?i:os\.|process\.env|getenv|self\.|this\.)")
DIGEST = r"^(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})$"
DIGEST_NAME = r"(?i)(sha-?\d*|md5|digest|checksum|commit|etag|integrity)\W{0,5}$"


def candidates(docs: DataFrame, path_column: str | None = None) -> DataFrame:
    """Every candidate of every whole text, with its number in the text and what stands around it."""
    path = F.col(path_column).cast("string") if path_column else F.lit(None).cast("string")
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), path.alias("path"))
    cut = rows.select("doc_id", "path", F.xxhash64("text").alias("text_key"),
                      F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found"),
                      F.split("text", CANDIDATE, -1).alias("between"))
    around = F.transform(F.sequence(F.lit(1), F.size("found")), lambda i: F.struct(
        i.alias("number"), F.element_at("found", i).alias("secret"),
        F.right(F.element_at("between", i), F.lit(CONTEXT)).alias("before"),
        F.left(F.element_at("between", i + 1), F.lit(CONTEXT)).alias("after")))
    return cut.filter(F.size("found") > 0).select("doc_id", "path", "text_key", F.explode(around).alias("c")) \
        .select("doc_id", "path", "text_key", "c.*")


def _features() -> dict[str, Column]:
    secret, size = F.col("secret"), F.length("secret")
    share = lambda pattern: F.regexp_count(secret, F.lit(pattern)) / size
    return {
        "length": size.cast("double"),
        "digits": share("[0-9]"),
        "upper": share("[A-Z]"),
        "letter_to_digit": share("(?<=[A-Za-z])(?=[0-9])"),
        "digit_to_letter": share("(?<=[0-9])(?=[A-Za-z])"),
        "case_changes": share("(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"),
        "vowel_to_consonant": share("(?<=[aeiouAEIOU])(?=[b-df-hj-np-tv-zB-DF-HJ-NP-TV-Z])"),
        "characters": F.size(F.array_distinct(F.split(secret, ""))) / size,
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(secret), "|".join(DICTIONARY), "")) / size,
        "word": secret.rlike("^[A-Za-z]?[a-z]*[.!?]?$").cast("double"),
        "sentence_follows": F.col("after").rlike("^ [a-z]+ [a-z]+").cast("double"),
        "test_path": F.coalesce(F.col("path").rlike(TEST_PATH), F.lit(False)).cast("double"),
        "inside_path": F.col("before").rlike(r"[./\\]$").cast("double"),
        "credential_near": F.col("before").rlike(CREDENTIAL).cast("double"),
        "assigned": F.col("before").rlike(r"""[=:]\s*["']?$""").cast("double"),
        "identifier_near": F.concat("before", F.lit(" "), "after").rlike(IDENTIFIER).cast("double"),
    }


def known_findings(found: DataFrame) -> DataFrame:
    """Candidates labelled where that is certain; the others get null, and the forest judges them.

    Issuers' formats and values of named credentials are secrets. UUIDs, plain numbers, named
    digests, and paths of plain words are not, nor are placeholders. An unquoted value of letters
    only may be a password or the next word of a sentence, so it is uncertain.
    """
    secret, before = F.col("secret"), F.col("before")
    harmless = secret.rlike(UUID) | secret.rlike(NUMBER) | secret.rlike(DIGEST) & before.rlike(DIGEST_NAME) \
        | (F.length(secret) <= 200) & secret.rlike(WORDS)
    assigned = before.rlike(ASSIGNED)
    word = secret.rlike("^[A-Za-z]+[.!?]?$") & ~before.rlike("[\"']$")
    return found.withColumn("label", F.when(secret.rlike(ISSUED), 1.0).when(assigned & secret.rlike(PLACEHOLDER), 0.0)
                            .when(assigned & ~word, 1.0).when(~assigned & harmless, 0.0))


def fitting_sample(labelled: DataFrame) -> DataFrame:
    """Distinct findings of each label: all of them, or a uniform sample of about ``FIT_FINDINGS``.

    The labels are sampled apart, so that a rare one is kept whole however common the other is.
    Findings of the same string after the same text count once.
    """
    sizes = labelled.groupBy("label").agg(F.approx_count_distinct(F.xxhash64("secret", "before"), 0.02).alias("n")).collect()
    parts = 10**12
    share = F.coalesce(*(F.when(F.col("label") == r.label, F.lit(int(parts * min(1.0, FIT_FINDINGS / max(r.n, 1))))) for r in sizes), F.lit(0))
    return labelled.filter(F.pmod(F.xxhash64("secret", "before"), F.lit(parts)) < share) \
        .groupBy("label", "secret", "before").agg(F.min("after").alias("after"), F.min("path").alias("path"))


def judge(found: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """Add each candidate's ``probability`` of being a secret, and the verdict ``is_secret``.

    ``labelled`` has the columns of candidates and ``label`` (1 for a secret, 0 for a false
    positive, null ignored); if it lacks one of the labels, every candidate gets the other. By
    default the candidates label themselves where that is certain; if these lack one of the
    labels, an uncertain candidate is a secret if a credential is named before it.
    """
    known = known_findings(found) if labelled is None else labelled
    sample = saved(fitting_sample(known.filter("label is not null")), "secret_labels")
    labels = [r.label for r in sample.select("label").distinct().collect()]
    if len(labels) < 2 and labelled is None:
        judged = known.withColumn("probability", F.coalesce("label", _features()["credential_near"])).drop("label")
    elif len(labels) < 2:
        judged = found.withColumn("probability", F.lit(float(labels[0]) if labels else 0.0))
    else:
        assembler = VectorAssembler(inputCols=[*_features()], outputCol="features")
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED)
        model = forest.fit(assembler.transform(sample.select("label", *(v.alias(k) for k, v in _features().items()))))
        scored = model.transform(assembler.transform(found.withColumns(_features())))
        judged = scored.select(*found.columns, vector_to_array("probability")[1].alias("probability"))
    return judged.withColumn("is_secret", F.col("probability") >= threshold)


def scan_secrets(docs: DataFrame, path_column: str | None = None, labelled: DataFrame | None = None) -> DataFrame:
    """Every candidate in every whole text, with its context, probability and verdict.

    Reads ``doc_id``, ``text`` and, if named, the column with the document's path. Null and
    empty texts have no candidates; repeated rows give repeated findings. ``text_key`` is the
    XXH64 hash of the text, by which findings meet their texts even if ``doc_id`` is null.
    """
    return judge(saved(candidates(docs, path_column), "secret_candidates"), labelled)


def redact_secrets(docs: DataFrame, path_column: str | None = None, labelled: DataFrame | None = None) -> DataFrame:
    """All documents, with each secret in ``text`` replaced and ``n_chars`` to match.

    Null and empty texts stay as they are; repeated rows all change alike. Other columns are kept,
    whatever their names.
    """
    used = ["doc_id", "text", "n_chars", *([path_column] if path_column else [])]
    return apart_from(docs, used, lambda rows: _redacted(rows, path_column, labelled))


def _redacted(docs: DataFrame, path_column: str | None, labelled: DataFrame | None) -> DataFrame:
    found = scan_secrets(docs, path_column, labelled).filter("is_secret")
    # Arrays hold findings of one text only, so the text bounds them.
    everywhere = F.when(F.length("secret") >= MIN_LENGTH, F.col("secret"))
    secrets = found.groupBy("text_key").agg(F.collect_set("number").alias("_numbers"),
                                            F.sort_array(F.collect_set(everywhere), asc=False).alias("_secrets"))
    # Texts without a candidate stay out of the join, and so out of its shuffle.
    suspect = F.coalesce(F.col("text").cast("string").rlike(CANDIDATE), F.lit(False))
    keyed = docs.filter(suspect).withColumn("_key", F.xxhash64(F.col("text").cast("string")))
    joined = keyed.join(secrets, keyed["_key"] == secrets["text_key"], "left")
    # Short secrets may be common words, so they go only where they were found; long ones go everywhere.
    strings = F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0))
    kept = F.transform(strings, lambda x, i: F.when(F.array_contains("_numbers", i + 1), F.lit(REPLACEMENT)).otherwise(x))
    pieces = F.zip_with(F.split("text", CANDIDATE, -1), kept, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    clean = F.aggregate("_secrets", F.array_join(pieces, ""), lambda text, secret: F.replace(text, secret, F.lit(REPLACEMENT)))
    changed = joined.withColumn("text", F.when(F.col("_secrets").isNotNull(), clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", F.when(F.col("_secrets").isNotNull(), size).otherwise(F.col("n_chars")))
    return docs.filter(~suspect).union(changed.select(*docs.columns))
