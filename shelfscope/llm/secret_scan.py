"""Scan for credentials in texts: what a credential word is set to and strings of
a credential's shape, then a random forest that sets aside the false positives
(digests, identifiers, paths, addresses, placeholders).

The forest sees a candidate's length, how often its characters change kind, how
much of it everyday words cover, whether it looks like a path, and the words
before it. It learns from labelled findings.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: 12 characters or more of the kinds that credentials are made of.
_CANDIDATE = r"[A-Za-z0-9][A-Za-z0-9+/_.@-]{10,}[A-Za-z0-9=]"
_WORD = (r"(?i:(?<!com|by|sur|tres)pass(?:word|wd|phrase|code)?\d*|pwd|secret(?:.?key)?|token|api.?key|access.?key|private.?key"
         r"|auth(?!or(?:s|ed|ing|ity|ities|ship)?\b)\w*|bearer|credentials?)")
_CREDENTIAL_WORDS = _WORD + r"\W*$"
#: A credential word, = or : and the value on the same line: all between quotes, or else all up to white space but for separators at its end.
_GIVEN = (r"(" + _WORD + r"""["'`\\\]]*[ \t]*(?:={1,3}>?|:=|:(?!:))[ \t]*(?i:(?:bearer|basic)[ \t]+)?)"""
          r"""(?:(["'`])([^\n]*?)\2|(\\?["'`]?)(\S+?)(?=[,;]*(?:\s|$)))""")
#: What stands where no value is told, and words with which a sentence goes on.
_PLACEHOLDER = (r"(?i)^(?:null|none|nil|undefined|true|false|required|optional|string|str|empty|hidden|redacted|your\W?\w*|[\W_]{1,3}|[*.x]+|<.*|\[.*|%?\$?\{.*|%\w|\$[a-z_]+"
                r"|an?|the|is|are|was|to|of|in|on|for|and|or|not|no|if|it|its|i|we|you|he|she|they|this|that|there|my|how|what|when|who|why|never|always)\W*$")
_OTHER_WORDS = r"(?i)(commit|sha\d*|md5|checksum|digest|hash|uuid|guid|id|version|build|card|phone|mail|path|file|url)\W*$"
#: Words that names and addresses hold, and random strings hardly ever do.
EVERYDAY_WORDS = (
    "admin", "archive", "asset", "build", "client", "code", "com", "config", "content", "data", "default", "demo", "example", "file", "home",
    "html", "image", "index", "info", "item", "jpg", "json", "local", "mail", "main", "model", "name", "net", "news", "office", "org", "page",
    "photo", "png", "report", "sample", "server", "service", "static", "system", "table", "test", "user", "version", "web", "www")

_FEATURES = ("length", "changes", "everyday", "digits", "capitals", "path", "address", "credential_word", "other_word", "assigned", "hexadecimal", "placeholder")


def candidates(docs: DataFrame) -> DataFrame:
    """Candidates in ``docs`` (doc_id, text): doc_id, word_no (0-based, in white
    space), candidate, before, and given. A given candidate is the whole value
    behind a credential word and = or :, whatever its length and characters, and
    before is the text from that word on. The others have a credential's shape,
    and before starts two words back."""
    # Exploding an array of one keeps the optimizer from working a column out anew for every use.
    once = lambda column: F.explode(F.array(column))
    # Text, credential word and value take turns.
    parts = F.split(F.regexp_replace(F.translate("text", "\1\2", "\3\3"), F.lit(_GIVEN), F.lit("\1$1$2$4\1$3$5\1$2")), "\1")
    found = docs.where(F.col("text").rlike("[0-9=:]")).select("doc_id", once(parts).alias("parts"))
    # Values are starred out for the search by shape, and a mark tells the words in which they begin.
    rest = F.array_join(F.transform("parts", lambda p, i: F.when(i % 3 == 2, F.concat(F.lit("\2"), F.regexp_replace(p, r"\S", "*"))).otherwise(p)), "")
    found = found.select("doc_id", "parts", once(F.split(rest, r"\s+")).alias("words"))
    begins = F.flatten(F.transform("words", lambda w, i: F.array_repeat(i, F.length(w) - F.length(F.replace(w, F.lit("\2"))))))
    given = F.transform(begins, lambda i, k: F.struct(i.alias("word_no"), F.get("parts", 3 * k + 2).alias("word"), F.get("parts", 3 * k + 1).alias("before"), F.lit(True).alias("given")))
    at = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: (F.length(F.get("words", i)) >= 12) & F.get("words", i).rlike("[0-9]"))
    shaped = F.transform(at, lambda i: F.struct(
        i.alias("word_no"), F.get("words", i).alias("word"), F.concat_ws(" ", F.get("words", i - 2), F.get("words", i - 1), F.lit("")).alias("before"), F.lit(False).alias("given")))
    each = found.select("doc_id", F.inline(F.concat(F.when(F.size("parts") > 1, given).otherwise(F.array()), shaped)))
    inside = F.when(F.col("given"), F.array("word")).otherwise(F.array_distinct(F.regexp_extract_all("word", F.lit(_CANDIDATE), F.lit(0))))
    each = each.select("doc_id", "word_no", "word", "before", "given", F.explode(inside).alias("candidate"))
    ahead = F.substring("word", F.lit(1), F.instr("word", F.col("candidate")) - 1)
    return each.where(F.when(F.col("given"), F.col("candidate") != "").otherwise(F.col("candidate").rlike("[0-9]"))).select(
        "doc_id", "word_no", "candidate", F.concat("before", ahead).alias("before"), "given")


def _with_features(found: DataFrame) -> DataFrame:
    c, n = F.col("candidate"), F.length("candidate")
    share = lambda pattern: F.regexp_count(c, F.lit(pattern)) / n
    flag = lambda column: column.cast("double")
    plain = F.regexp_replace(F.lower(c), "|".join(EVERYDAY_WORDS), "")
    values: dict[str, Column] = {
        "length": n.cast("double"), "changes": share("[a-z](?=[A-Z0-9])|[A-Z](?=[a-z0-9])|[0-9](?=[A-Za-z])"), "everyday": 1 - F.length(plain) / n,
        "digits": share("[0-9]"), "capitals": share("[A-Z]"), "path": share("[/.]"), "address": flag(c.contains("@")),
        "credential_word": flag(F.col("before").rlike(_CREDENTIAL_WORDS)), "other_word": flag(F.col("before").rlike(_OTHER_WORDS)),
        "assigned": flag(F.col("before").rlike("[=:]\\W*$")), "hexadecimal": flag(c.rlike("^[0-9a-f]+$")),
        "placeholder": flag(c.rlike(_PLACEHOLDER))}
    return found.withColumns(values)


def starter_findings(spark: SparkSession, each: int = 60) -> DataFrame:
    """Labelled findings (text, label) to begin with, ``each`` for every format
    below. All values are made up from digests of a counter; none is real."""
    digest = F.sha2(F.concat(F.lit("finding "), F.col("id").cast("string")), 256)
    part = lambda n, at=1: F.substring(digest, at, n)
    mixed = F.translate(digest, "0123456789abcdef", "Gh7KmN2pQrS9tVxZ")
    digits = F.substring(F.translate(digest, "abcdef", "123456"), 1, 16)
    word = lambda n, at=1: F.translate(part(n, at), "0123456789", "ghijklmnop")
    letters = word(6)
    one_of = lambda *values: F.get(F.array(*map(F.lit, values)), (F.col("id") % len(values)).cast("int"))
    secret = {
        "AWS": F.concat(F.lit("on AKIA"), F.upper(F.substring(mixed, 1, 16))), "password": F.concat(F.lit("and password="), part(18)),
        "token": F.concat(F.lit('at token = "'), part(40), F.lit('"')), "key": F.concat(F.lit("api_key: "), F.substring(mixed, 1, 32)),
        "secret": F.concat(F.lit("client secret="), F.substring(mixed, 5, 24)), "bearer": F.concat(F.lit("Authorization: Bearer "), F.substring(mixed, 1, 40)),
        "hosted": F.concat(F.lit("use ghp_"), F.substring(mixed, 1, 36)), "short": F.concat(F.lit("password="), word(5), F.substring(digits, 1, 2), word(3, 9)),
        "word": F.concat(F.lit("Password: "), F.substring(word(12), F.lit(1), 4 + (F.col("id") % 9).cast("int"))), "pin": F.concat(F.lit("passcode: "), F.substring(digits, 1, 4)),
        "phrase": F.concat(F.lit('passphrase="'), F.concat_ws(" ", word(5), word(6, 9), word(4, 17), word(7, 25)), F.lit('"')),
        "joined": F.concat(F.lit("passphrase="), F.concat_ws("-", word(5), word(6, 9), word(4, 17), word(7, 25))),
        "everyday": F.concat(F.lit("pwd="), one_of(*EVERYDAY_WORDS), one_of("", "123", "!", "-admin", "2024", "@home")),
        "broken": F.concat(F.lit("secret: "), F.concat(part(3), one_of("!", "$", "#", "&", "%"), F.substring(mixed, 1, 4), one_of("&", "@", "!", "/"), word(4, 9)))}
    harmless = {
        "commit": F.concat(F.lit("in commit "), part(40)), "checksum": F.concat(F.lit("with sha256: "), digest), "md5": F.concat(F.lit("md5="), part(32)),
        "uuid": F.concat(F.lit("the id "), F.concat_ws("-", part(8), part(4, 9), part(4, 13), part(4, 17), part(12, 21))),
        "asset": F.concat(F.lit("from /static/images/"), part(8), F.lit(".png")), "page": F.concat(F.lit("see www.example.com/news/"), digits),
        "mail": F.concat(F.lit("write to "), letters, F.lit(".42@mail7.example.com")), "card": F.concat(F.lit("and the "), digits),
        "build": F.concat(F.lit("version 2024."), F.substring(digits, 1, 4), F.lit("-build"), F.substring(digits, 5, 3)),
        "name": F.concat(F.lit("called "), letters, F.lit("-report_2024")),
        "placeholder": F.concat(one_of("password=", "token: ", "secret = ", "api_key="), one_of("null", "None", "<password>", "${PASSWORD}", "required", "******", "$TOKEN")),
        "sentence": F.concat(one_of("the secret: ", "a token: ", "the password: "), one_of("the", "you", "it", "never", "is"))}
    rows = [F.struct(text.alias("text"), F.lit(label).alias("label")) for label, kinds in ((1.0, secret), (0.0, harmless)) for text in kinds.values()]
    return spark.range(0, each, 1, 1).select(F.inline(F.array(*rows)))


def trained(findings: DataFrame, seed: int = 1) -> PipelineModel:
    """The forest, from labelled findings: text with one candidate, label 1 or 0.
    They should fit one task: some 100,000 at most."""
    rows = findings.select(F.struct("text", "label").alias("doc_id"), "text")
    rows = _with_features(candidates(rows)).select("doc_id.label", *_FEATURES).coalesce(1)
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=40, maxDepth=6, seed=seed, featureSubsetStrategy="onethird").fit(assembler.transform(rows))
    return PipelineModel([assembler, forest])


def _scored(docs: DataFrame, findings: DataFrame) -> DataFrame:
    scored = trained(findings).transform(_with_features(candidates(docs.select("doc_id", "text"))))
    score = F.get(vector_to_array("probability"), F.lit(1))
    return scored.select("doc_id", "word_no", "candidate", score.alias("score"), (score >= 0.5).alias("is_secret"), "before", "given")


def secrets(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Every candidate in the whole texts of ``docs`` (doc_id, text): doc_id,
    word_no, candidate, score (0 to 1) and is_secret. Null and empty texts have
    none; repeated rows give repeated findings; null ids are kept."""
    return _scored(docs, findings).drop("before", "given")


def redacted(docs: DataFrame, findings: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; all rows and
    columns stay. Rows that share an id share their secrets. A secret that could
    be a common word or number goes only where its credential word stands."""
    common = F.col("given") & (F.length("candidate") < 12) & ((F.length("candidate") < 8) | F.col("candidate").rlike("^([A-Za-z]+|[0-9]+)$"))
    secret = F.struct("candidate", F.when(common, F.col("before")).otherwise("").alias("before"))
    found = _scored(docs, findings).where("is_secret").groupBy(F.col("doc_id").alias("found_in")).agg(F.collect_set(secret).alias("found"))
    rows = docs.select(F.struct("*").alias("row")).join(found, F.col("row.doc_id").eqNullSafe(F.col("found_in")), "left")
    # Longer secrets first: one may hold another.
    longest = F.array_sort("found", lambda a, b: F.length(b["candidate"]) - F.length(a["candidate"]))
    text = F.when(F.col("found").isNull(), F.col("row.text")).otherwise(F.aggregate(
        longest, F.col("row.text"), lambda t, s: F.replace(t, F.concat(s["before"], s["candidate"]), F.concat(s["before"], F.lit(mark)))))
    return rows.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
