"""Credentials left in text: a wide pattern finds candidates, and a random forest
trained on labelled findings removes the false positives.

Everything runs as DataFrame expressions. The trained trees become one SQL
expression, which is evaluated on the candidates inside each row's array, so a
scan neither shuffles nor leaves the JVM.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What may pad a credential; an '=' before a value assigns it instead.
_PADDING = r"(?:={1,2}(?![A-Za-z0-9_+/.~=-]))?"
#: A value of 4 or more characters that is assigned or quoted, or else a run of 16 or
#: more credential characters with a digit in it.
CANDIDATE = (
    r"(?<![A-Za-z0-9_+/.~-])(?:"
    r"(?:(?<=[=:]\s{0,3}[\"'`]?)(?<!:(?=//))|(?<=[\"'`])(?=[^\s\"'`]{4,}+[\"'`]))[A-Za-z0-9_+/.~!@#$%^*-]{4,}"
    r"|(?=[A-Za-z_+/.~-]*+[0-9])[A-Za-z0-9_+/.~-]{16,}"
    r")" + _PADDING
)
#: Characters of text kept on each side as the neighbouring words.
NEAR = 40
MASK = "<SECRET>"
#: Candidates whose sizes are added up together.
BLOCK = 300

#: Parts of names, hosts and placeholders; credentials hold few of them.
DICTIONARY = (
    "access", "admin", "application", "archive", "asset", "auth", "blog", "build", "cache", "change", "client",
    "com", "config", "content", "data", "default", "document", "download", "environ", "example", "false", "file",
    "forum", "here", "home", "html", "http", "image", "index", "insert", "item", "john", "key", "mail", "media",
    "model", "name", "net", "news", "none", "null", "number", "optional", "order", "org", "page", "password", "photo",
    "placeholder", "post", "product", "public", "release", "report", "required", "sample", "script", "section",
    "secret", "self", "server", "service", "shop", "static", "store", "string", "table", "test", "the", "token",
    "true", "upload", "user", "version", "video", "www", "your", "ing", "ion",
)
_CREDENTIAL_NAME = r"(?i)(token|secret|passw|pwd|api.?key|auth|credential|private|access.?key|bearer)"
_HARMLESS_NAME = (
    r"(?i)(commit|revision|sha|md5|checksum|digest|etag|uuid|guid|phone|card|account|isbn|invoice|order|build|version)"
)

FEATURES = (
    "length", "transitions", "digits", "capitals", "coverage", "dots", "example_path", "credential_near",
    "harmless_near", "assigned", "quoted", "colour", "called",
)


def finding_features(finding: Column, path: Column) -> dict[str, Column]:
    """Numbers the forest decides by, for ``finding(found, before, after)``."""
    found, before, after = finding["found"], finding["before"], finding["after"]
    size = F.length(found).cast("double")

    def share(pattern: str) -> Column:
        return F.regexp_count(found, F.lit(pattern)) / size

    def holds(text: Column, pattern: str) -> Column:
        return F.coalesce(text.rlike(pattern), F.lit(False)).cast("double")

    known = F.regexp_replace(F.lower(found), "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")
    return {
        "length": size,
        "transitions": share(r"(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "coverage": 1 - F.length(known) / size,
        "dots": share("[./]"),
        "example_path": holds(path, r"(?i)(example|sample|test|fixture|mock|docs?/)"),
        "credential_near": holds(before, _CREDENTIAL_NAME + r"\W*(\w+\W+){0,2}$"),
        "harmless_near": holds(before, _HARMLESS_NAME + r"\W*(\w+\W+){0,2}$"),
        "assigned": holds(before, r"[=:]\s*[\"'`]?$"),
        "quoted": holds(before, r"[\"'`]$") * holds(after, r"^[\"'`]"),
        "colour": holds(before, r"[#@/]$"),
        "called": holds(after, r"^[(\[]"),
    }


def split_at_candidates(text: Column) -> tuple[Column, Column]:
    """The candidates of a text, and the texts around them (one more)."""
    return F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), F.split(text, CANDIDATE, -1)


def candidate_findings(text: Column) -> Column:
    """Array of ``(found, before, after, start)`` in text order; ``start`` counts
    characters from 0. NULL and empty texts have none."""
    found, around = F.col("_found"), F.col("_around")
    return F.when(
        F.size(found) > 0,
        F.transform(
            F.sequence(F.lit(0), F.size(found) - 1),
            lambda i: F.struct(
                found[i].alias("found"),
                # The name that a value is assigned to can be a candidate itself.
                F.right(
                    F.concat(F.when(i > 0, found[i - 1]).otherwise(""), around[i]), F.lit(NEAR)
                ).alias("before"),
                F.left(around[i + 1], F.lit(NEAR)).alias("after"),
            ),
        ),
    )


def example_findings(spark: SparkSession, rows: int = 12_000) -> DataFrame:
    """Labelled findings to train on: ``found, before, after, path, secret``.

    They are made up from random characters in the forms in which credentials,
    and the things most often mistaken for them, occur in text and code.
    """
    def chars(alphabet: str, length: int, salt: int) -> str:
        return (
            f"concat_ws('', transform(sequence(1, {length}), "
            f"k -> substr('{alphabet}', 1 + cast(pmod(xxhash64(id, k, {salt}), {len(alphabet)}) as int), 1)))"
        )

    lower_hex, upper_hex = "0123456789abcdef", "0123456789ABCDEF"
    small, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    mixed = small.upper() + small + digits
    # Each form: (text, words before it, characters after it, secret).
    forms = [
        (chars(lower_hex, 40, 1), 'token = "', '"', 1), (chars(upper_hex, 40, 2), 'TOKEN = "', '"!! ', 1),
        (chars(lower_hex, 32, 3), "api_key=", " ", 1), (chars(mixed, 40, 4), "secret_access_key: ", " ", 1),
        (f"concat('AKIA', {chars(small.upper() + digits, 16, 5)})", "the key is ", " ", 1),
        (f"concat('ghp_', {chars(mixed, 36, 6)})", "with ", " ", 1),
        (chars(mixed, 24, 7), "password: '", "'", 1), (chars(mixed + "-_", 64, 8), "Authorization: Bearer ", " ", 1),
        (chars(digits, 16, 9), "pay with ", " ", 0), (chars(digits, 16, 10), "the number is. ", " and", 0),
        (f"concat('mail', {chars(digits, 1, 11)}, '.example.com')", "someone.12@", " ", 0),
        (f"concat('www.', {chars(small, 9, 12)}, '.org/', {chars(digits, 4, 13)})", "https://", " ", 0),
        (chars(lower_hex, 40, 14), "commit ", " ", 0), (chars(lower_hex, 32, 15), "md5 checksum: ", " ", 0),
        (f"concat_ws('-', {chars(lower_hex, 8, 16)}, {chars(lower_hex, 4, 17)}, {chars(lower_hex, 12, 18)})",
         "uuid = ", " ", 0),
        (f"concat('your_token_here_', {chars(digits, 2, 19)})", 'token = "', '"', 0),
        (f"concat({chars(small, 14, 20)}, {chars(digits, 2, 21)})", "and the ", " of", 0),
        (f"concat_ws('-', {chars(small, 7, 22)}, {chars(digits, 4, 23)}, 'version')", "see ", " ", 0),
        # Short values, and values without a digit.
        (chars(mixed, 8, 24), "password=", " ", 1), (chars(small, 12, 25), 'password: "', '"', 1),
        (chars(mixed, 12, 26), "/login?token=", "&page=2", 1), (chars(small + small.upper(), 20, 27), "API_KEY=", " ", 1),
        (f"concat({chars(small, 6, 28)}, {chars(digits, 2, 29)})", "DB_PASSWORD=", " ", 1),
        (chars(small, 7, 30), "note: ", " ", 0), (chars(small, 10, 31), 'called "', '"', 0),
        (chars(mixed, 8, 32), "id=", " ", 0), (chars(digits, 5, 33), "width=", " ", 0),
        (chars(small, 9, 34), "token = ", "(text)", 0), (f"concat('self.', {chars(small, 5, 35)})", "token = ", "[0]", 0),
        ("element_at(array('None', 'null', 'true', 'false', 'string', 'required', 'your_password', 'example', "
         "'optional', 'default'), cast(1 + pmod(xxhash64(id, 36), 10) as int))", "password: ", " ", 0),
        (f"concat({chars(small, 6, 37)}, '.12@mail', {chars(digits, 1, 38)}, '.example.com')", "mail: ", " ", 0),
        (f"concat('SERVICE_', {chars(digits, 1, 39)}, '_SECRET_ACCESS_KEY')", "export ", "=", 0),
    ]
    cases = " ".join(
        "when {0} then named_struct('found', {1}, 'before', '{2}', 'after', '{3}', 'secret', {4})".format(
            i, text, before.replace("'", "\\'"), after.replace("'", "\\'"), secret
        )
        for i, (text, before, after, secret) in enumerate(forms)
    )
    # A generator's output is computed once, not again wherever a feature reads it.
    return spark.range(0, rows, 1, 4).selectExpr(
        f"inline(array(case id % {len(forms)} {cases} end))",
        "if(pmod(xxhash64(id), 3) = 0, 'src/main', 'notes') as path",
    ).select("found", "before", "after", "path", "secret")


def fit_forest(findings: DataFrame, trees: int = 15, depth: int = 6, seed: int = 11):
    """Random forest on labelled ``findings(found, before, after, path, secret)``."""
    finding = F.struct("found", "before", "after")
    rows = findings.select(
        *(c.alias(n) for n, c in finding_features(finding, F.col("path")).items()),
        F.col("secret").cast("double").alias("secret"),
    )
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    return RandomForestClassifier(
        labelCol="secret", numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird"
    ).fit(vectors)


_NODE = re.compile(r"(If|Else) \(feature (\d+) (<=|>) ([-\d.Ee]+)\)|Predict: ([\d.]+)")


def forest_votes(model, features: dict[str, Column]) -> Column:
    """Share of a fitted forest's trees that vote for a secret, as an expression."""
    names = list(FEATURES)

    def grow(nodes) -> Column:
        kind, feature, _, bound, leaf = next(nodes)
        if not kind:
            return F.lit(float(leaf))
        low = grow(nodes)
        next(nodes)  # the matching Else repeats the condition
        return F.when(features[names[int(feature)]] <= float(bound), low).otherwise(grow(nodes))

    votes = [grow(iter(_NODE.findall(tree.toDebugString))) for tree in model.trees]
    return sum(votes[1:], votes[0]) / len(votes)


def scan_secrets(docs: DataFrame, model, text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """``docs`` with ``secrets``, an array of ``(found, start, votes)``, and
    ``clean_text``, the text with each of them replaced by a mask.

    A text that is NULL stays NULL and, like one without secrets, has an empty
    array; every other character is kept.
    """
    path = F.coalesce(F.col(path_col).cast("string"), F.lit("")) if path_col else F.lit("")
    found, around = split_at_candidates(F.col(text_col))
    inner = "struct<found:string,start:int,votes:double>"
    split = _once(docs, _found=found, _around=around)
    judged = _once(_once(split, _findings=candidate_findings(F.col(text_col))), _judged=F.transform(
        "_findings", lambda x: F.struct(x["found"].alias("found"), _votes(model, x, path).alias("votes"))
    ))
    parts = F.transform(
        F.col("_judged"), lambda x, i: F.concat(
            F.col("_around")[i], F.when(x["votes"] > 0.5, F.lit(MASK)).otherwise(x["found"])
        )
    )
    size = F.size("_found")
    # Places are sums of the sizes before them: those of whole blocks, and the rest.
    sizes = F.transform("_judged", lambda x, i: F.length(F.col("_around")[i]) + F.length(x["found"]))
    placed = _once(_once(judged, _sizes=sizes), _blocks=F.transform(
        F.sequence(F.lit(0), F.floor(size / BLOCK).cast("int")), lambda b: _total(F.slice("_sizes", 1, b * BLOCK))
    ))
    starts = F.transform(F.col("_judged"), lambda x, i: F.struct(
        x["found"].alias("found"),
        (
            F.col("_blocks")[F.floor(i / BLOCK).cast("int")] + F.length(F.col("_around")[i])
            + _total(F.slice("_sizes", i - i % BLOCK + 1, i % BLOCK))
        ).alias("start"),
        x["votes"].alias("votes"),
    ))
    return placed.select(
        *docs.columns,
        F.coalesce(F.filter(starts, lambda x: x["votes"] > 0.5), F.array().cast(f"array<{inner}>")).alias("secrets"),
        F.when(size > 0, F.concat(F.array_join(parts, ""), F.col("_around")[size]))
        .otherwise(F.col(text_col)).alias("clean_text"),
    )


def _once(docs: DataFrame, **columns: Column) -> DataFrame:
    """``docs`` with more columns, which come out of a generator: Spark would copy a
    plain expression into the functions that read it for every element of an array."""
    return docs.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def _total(sizes: Column) -> Column:
    return F.aggregate(sizes, F.lit(0), lambda total, size: total + size)


def _votes(model, finding: Column, path: Column) -> Column:
    return forest_votes(model, finding_features(finding, path))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Every credential found in the ``documents`` table: one row per document
    with its findings, their number and the masked text's length."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source")
    scanned = scan_secrets(docs, fit_forest(example_findings(spark)), path_col="source")
    return scanned.select("doc_id", F.size("secrets").alias("n_secrets"), "secrets", "clean_text")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All rows of ``docs`` with the credentials in their texts masked."""
    scanned = scan_secrets(docs, fit_forest(example_findings(spark)), path_col="source")
    return scanned.select(*(F.col("clean_text").alias("text") if c == "text" else c for c in docs.columns))
