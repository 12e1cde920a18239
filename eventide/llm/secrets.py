"""Credentials in texts, with a random forest that sorts out false findings."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.texts import once, words_of

# A finding: 16 or more characters of keys and digests, one of them a digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}"
SECRET_WORDS = "token|secret|passw|pwd|api.?key|credential|private|auth|access.?key|bearer"
DIGEST_WORDS = "commit|sha|md5|checksum|digest|revision|etag|hash|uuid|guid|build|version|order|card|account"
# Words that people write into names, paths and placeholders but that random keys don't hold.
DICTIONARY = (
    "example|sample|dummy|changeme|placeholder|default|your|insert|here|test|user|name|local|path|file|config|server|client|"
    "data|table|index|value|number|string|public|private|secret|token|password|key|http|www|com|org|lib|bin|home|build|release|"
    "version|image|small|large|first|last|date|time|page|order|item|group|model|service|the|and|for|with|from|xxx|abc|123"
)
NEAR = 64  # characters next to a string that may name it
# A name that marks its value as a credential, the sign behind it, and the value, whatever its form or length.
NAME_AND_SIGN = r"""(?i)(?:passw|pwd|secret|token|api.?key|credential|auth|access.?key)[\w.-]{0,20}["'`]?\s?(?:=>|[=:])\s?"""
NAMED = NAME_AND_SIGN + r"""["'`]?([^\s"'`,;<>&(){}\[\]]{4,})"""
IN_URL = r"://[^\s/:@]{0,200}:([^\s/@]{1,})(?=@)"
START, END, PART = "\x01", "\x02", "\x03"
FEATURES = ["length", "digits", "transitions", "variety", "coverage", "near_secret", "near_digest", "assigned", "test_path"]


def describe(findings: DataFrame) -> DataFrame:
    """``findings`` (candidate, before, after, path) with the forest's features."""
    c, before = F.col("candidate"), F.lower(F.coalesce("before", F.lit("")))
    size = F.greatest(F.char_length(c), F.lit(1))
    changes = F.regexp_count(c, F.lit("[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"))
    near = F.concat_ws(" ", before, F.lower("after"))
    flag = lambda x: F.coalesce(x, F.lit(False)).cast("double")
    return findings.withColumns({
        "length": size.cast("double"),
        "digits": F.regexp_count(c, F.lit("[0-9]")) / size,
        "transitions": changes / size,
        "variety": F.size(F.array_distinct(F.split(F.lower(c), ""))) / F.sqrt(size),
        "coverage": 1 - F.char_length(F.regexp_replace(F.lower(c), DICTIONARY, "")) / size,
        "near_secret": flag(before.rlike(SECRET_WORDS)),
        "near_digest": flag(near.rlike(DIGEST_WORDS)),
        "assigned": flag(before.rlike("[=:]\\s*[\"'`]?$")),
        "test_path": flag(F.lower("path").rlike("test|example|sample|mock|fixture|docs?/")),
    })


def made_up_findings(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """Labelled findings to train with: (candidate, before, after, path, label), all invented.

    Random keys of usual forms beside words for secrets are true findings.
    False ones are the same forms beside words for digests, numbers, names put
    together from words, and placeholders beside words for secrets.
    """
    n, pick = F.col("id"), lambda salt, *of: F.get(F.lit(list(of)), F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(of))).cast("int"))
    hex64 = F.sha2(n.cast("string"), 256)
    keys = F.regexp_replace(F.base64(F.unhex(hex64)), "=", "")
    uuid = F.concat_ws("-", *[F.substring(hex64, a, k) for a, k in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    word = lambda salt: pick(salt, "user", "config", "server", "index", "table", "release", "model", "service", "image", "order", "harbour", "meadow")
    name = F.concat_ws("_", word(1), word(2), word(3), F.pmod(n, F.lit(100)).cast("string"))
    blank = pick(4, "your_api_key_here_123", "EXAMPLE1EXAMPLE2EXAMPLE3", "xxxxxxxxxxxxxxxxxxxx1234", "changeme_changeme_1", "test_token_0123456789")
    digits = F.translate(F.left(hex64, F.lit(16)), "abcdef", "012345")
    secret = F.concat(pick(5, "token", "secret", "api_key", "password", "pwd", "AUTH", "access key", "private_key", "the token"), pick(6, ' = "', ": ", "=", ' "', " "))
    digest = F.concat(pick(7, "commit", "sha256", "checksum", "revision", "etag", "md5", "build"), pick(8, ": ", " ", "=", ' "'))
    plain = pick(9, "and the", "was", "see", "in", "of", "call 555", "to", "")
    forms = [F.left(hex64, F.lit(40)), F.upper(F.left(hex64, F.lit(40))), F.left(keys, F.lit(32)), keys, F.concat(F.lit("AKIA"), F.upper(F.left(hex64, F.lit(16)))), F.left(hex64, F.lit(32))]
    form = F.get(F.array(*forms), F.pmod(F.xxhash64("id", F.lit(10)), F.lit(len(forms))).cast("int"))
    short = F.left(keys, F.pmod(n, F.lit(9)).cast("int") + 6)
    phrase = F.concat(pick(13, "hunter", "tiger", "summer", "monkey", "dragon", "kitten", "purple", "winter"), F.left(F.translate(hex64, "abcdef", ""), F.pmod(F.xxhash64("id", F.lit(16)), F.lit(4)).cast("int") + 1), pick(14, "", "!", "secret", "rain"))
    letters = F.translate(F.left(hex64, F.lit(32)), "0123456789", "ghijkmnpqr")
    nothing = pick(15, "changeme", "your_password", "password", "example", "placeholder", "xxxxxxxx", "default", "string", "test", "your-token-here", "secret", "user_token")
    kinds = [(short, secret, 1), (phrase, secret, 1), (letters, secret, 1), (nothing, secret, 0), (nothing, secret, 0), (form, secret, 1), (form, secret, 1), (form, secret, 1), (form, digest, 0), (digits, plain, 0), (uuid, plain, 0), (name, plain, 0), (blank, secret, 0), (name, secret, 0)]
    kind = F.pmod(n, F.lit(len(kinds)))
    choose = lambda k: F.get(F.array(*[F.lit(x[k]) for x in kinds]), kind.cast("int"))
    return spark.range(rows).select(
        choose(0).alias("candidate"), choose(1).alias("before"), pick(11, "", "is", "and", "end").alias("after"),
        pick(12, "src/app", "notes", "config/prod", "web", "lib").alias("path"), choose(2).cast("double").alias("label"),
    )


def train(findings: DataFrame, trees: int = 30, depth: int = 8) -> RandomForestClassificationModel:
    """Fit the forest on labelled ``findings`` (candidate, before, after, path, label)."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(describe(findings)).select("features", "label")
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=0).fit(rows)


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """(id, path, word, place, candidate, before, after) for each string that has a key's form.

    ``word`` is the number of the white-space-separated word that holds it and
    ``place`` its number among such strings of the word, both from 0.
    ``before`` is what names the string: the text since the string before it in
    the word, or since an earlier one where only signs part them, as in lists.
    At the start of a word the two words before belong to it too, and the last
    string of a word has the next word as ``after``.  Of each such piece the
    ``NEAR`` characters next to the string count, so that long words without
    blanks, as in minified files, take no more than their length.
    """

    def holders(words: Column) -> Column:
        def at(w: Column, i: Column) -> Column:
            ahead = F.concat_ws(" ", *[F.right(F.get(words, i - k), F.lit(NEAR)) for k in (2, 1)])
            behind = F.left(F.get(words, i + 1), F.lit(NEAR))
            return F.struct(i.alias("word"), w.alias("whole"), ahead.alias("ahead"), behind.alias("behind"))

        return F.filter(F.transform(words, lambda w, i: F.when(w.rlike(CANDIDATE), at(w, i))), lambda x: x.isNotNull())

    def strings(part: Column, k: Column) -> Column:
        def of(pieces: Column) -> Column:
            def at(x: Column, j: Column) -> Column:
                last = F.get(pieces, j)
                signs = F.call_function("substring_index", last, F.lit(END), F.lit(-1))
                name = F.when((j == 0) | signs.rlike("[=:]"), F.right(F.translate(last, END, ""), F.lit(NEAR)))
                listed = F.concat(F.right(F.get(pieces, F.lit(0)), F.lit(NEAR)), F.right(signs, F.lit(NEAR)))
                found = F.call_function("substring_index", x, F.lit(END), F.lit(1))
                return F.struct(found.alias("candidate"), F.coalesce(name, listed).alias("head"), (k == 0).alias("leads"))

            return F.transform(F.slice(pieces, 2, F.size(pieces)), at)

        return once(F.split(part, START), of)

    held = docs.where(F.col(text_col).rlike(CANDIDATE))
    path = F.col(path_col).cast("string") if path_col else F.lit(None).cast("string")
    words = held.select(F.col(id_col).alias("id"), path.alias("path"), F.explode(once(words_of(F.col(text_col)), holders)).alias("hit")).select("id", "path", "hit.*")

    # Strings are put between START and END; a PART begins where letters follow a string.
    marked = F.regexp_replace(F.translate("whole", START + END + PART, "   "), CANDIDATE, f"{START}$0{END}")
    parts = F.split(F.regexp_replace(marked, rf"{END}(?=[^{START}\p{{L}}]*\p{{L}})", END + PART), PART)
    found = words.select(
        "id", "path", "word", "ahead", "behind", F.regexp_count("whole", F.lit(CANDIDATE)).alias("strings"),
        F.posexplode(F.flatten(F.transform(parts, strings))).alias("place", "hit"),
    )
    return found.select(
        "id", "path", "word", "place", "hit.candidate",
        F.when(F.col("hit.leads"), F.concat_ws(" ", F.when(F.col("ahead") != "", F.col("ahead")), "hit.head")).otherwise(F.col("hit.head")).alias("before"),
        F.when(F.col("place") == F.col("strings") - 1, F.col("behind")).alias("after"),
    )


def named_values(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None) -> DataFrame:
    """The same columns for values that a name or a URL marks as credentials and that haven't a key's form."""
    path = F.col(path_col).cast("string") if path_col else F.lit(None).cast("string")
    text = F.col(text_col)
    held = docs.where(text.rlike(NAMED) | text.rlike(IN_URL)).select(F.col(id_col).alias("id"), path.alias("path"), words_of(text).alias("whole"))
    none = F.array(F.lit(None).cast("string"))
    beside = F.arrays_zip("whole", F.concat(none, "whole").alias("last"), F.concat(none, none, "whole").alias("second_last"), F.slice("whole", 2, F.size("whole")).alias("next"))
    words = held.select("id", "path", F.posexplode(beside).alias("word", "w")).select("id", "path", "word", "w.*").where("whole IS NOT NULL")
    # The name may stand in the words before; what is taken of them ends in its sign, so no value is found twice.
    ahead = F.concat_ws(" ", F.right("second_last", F.lit(NEAR)), F.right("last", F.lit(NEAR)), F.lit(""))
    words = words.select("id", "path", "word", "whole", F.concat(F.regexp_extract(ahead, f"{NAME_AND_SIGN}$", 0), "whole").alias("named"), "next")
    hits = lambda source, pattern: F.arrays_zip(F.regexp_extract_all(source, F.lit(pattern), F.lit(0)).alias("all"), F.regexp_extract_all(source, F.lit(pattern), F.lit(1)).alias("value"))
    found = words.select("id", "path", "word", "next", F.posexplode(F.concat(hits("named", NAMED), hits("whole", IN_URL))).alias("place", "hit"))
    value = F.col("hit.value")
    before = F.left("hit.all", F.char_length("hit.all") - F.char_length(value))
    # Inside a URL the place is what names the value.
    before = F.when(F.col("hit.all").contains("://") & before.endswith(":"), F.concat(before, F.lit(" password="))).otherwise(before)
    return found.where(~value.rlike(CANDIDATE)).select("id", "path", "word", "place", value.alias("candidate"), F.right(before, F.lit(NEAR)).alias("before"), F.left("next", F.lit(NEAR)).alias("after"))


def scan(docs: DataFrame, model: RandomForestClassificationModel, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = None, min_probability: float = 0.5) -> DataFrame:
    """One row for each string that has a key's form, and for each value that its name or place in a URL marks as a credential.

    Columns: id, ``word``, ``named`` (whether the row is of the second kind),
    ``place`` (among the strings of that kind in the word), ``redacted``, ``digest``, ``probability`` and ``is_secret``.

    The string itself is not returned, only its first characters (four at most), its
    length and its SHA-256, which tells repeated findings.  Null and empty
    texts have no rows; repeated rows have the same findings each.
    """
    found = candidates(docs, id_col, text_col, path_col).withColumn("named", F.lit(False)).unionByName(
        named_values(docs, id_col, text_col, path_col).withColumn("named", F.lit(True)))
    found = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(describe(found))
    scored = model.transform(found).withColumn("p", vector_to_array("probability")[1])
    return scored.select(
        F.col("id").alias(id_col), "word", "named", "place", F.concat(F.left("candidate", F.least(F.lit(4), F.char_length("candidate") / 4).cast("int")), F.lit("... "), F.char_length("candidate").cast("string")).alias("redacted"),
        F.sha2("candidate", 256).alias("digest"), F.col("p").alias("probability"), (F.col("p") >= min_probability).alias("is_secret"),
    )
