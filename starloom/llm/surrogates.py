"""Replaces personal data and secrets by made-up values of the same kind.

Each detected mention is reduced to a canonical value: a phone number to its
digits, a mail address to lower case.  A keyed hash gives every canonical value
one surrogate, so all mentions of it, however written, stay linked, and nobody
without the key can repeat the mapping.  Surrogates are checked against each
other and against all real values, and drawn again where they clash.  Each
mention is then written in its own layout.  All steps are Spark expressions.

A person is found by a title and replaced word by word, so that "Mr John Smith",
"Mr Smith", "John" and "SMITH" in one text keep pointing to the same invented person.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import scratch_dir

OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"

#: Titles before a name, by the gender that they tell.
MALE_TITLES = "Mr|Herr|Monsieur|Señor|Господин|господин"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Señora|Госпожа|госпожа"
OTHER_TITLES = "Dr|Prof|Doctor|Professor"

#: One word of a name, such as Smith, O'Neil or Smith-Jones.
NAME_WORD = r"\p{Lu}\p{L}*(?:['’-]\p{Lu}\p{L}*)*(?![\p{L}\p{N}_])"

#: One or more titles and initials, then a family name or a given and a family name.
BEFORE_NAME = rf"(?:(?:{MALE_TITLES}|{FEMALE_TITLES}|{OTHER_TITLES})\.? )+(?:\p{{Lu}}\. )*"
PERSON = rf"(?<!\w){BEFORE_NAME}{NAME_WORD}(?: {NAME_WORD})?"

#: The value of a password or token up to its last letter or digit.  In quotes it runs to the closing one,
#: otherwise to white space or a quote; punctuation at the end of a sentence does not count for its length.
SECRET = r"""(?<=(?i:token|password|passwd|secret|api_key|apikey)["']? ?[=:] ?["']?)(?:
    (?<=")(?=[^"\r\n]{8,}+")[^"\r\n]*[\p{L}\p{N}]
    |(?<=')(?=[^'\r\n]{8,}+')[^'\r\n]*[\p{L}\p{N}]
    |(?=[^\s"']{7,}[^\s"'.,;:)\]}])[^\s"']*[\p{L}\p{N}])""".replace("\n    ", "")

#: What a mention looks like, in the order of trial.  Only secrets are in a capturing group.
PATTERNS = {
    "secret": f"({SECRET})",
    "email": r"(?<![\w.+-])[\w.+-]{1,64}+@[\w-]{1,63}+(?:\.[\w-]{1,63}+)+",
    "ip": rf"(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\w)",
    "ipv6": r"(?<![\w:.])(?=[0-9A-Fa-f:]*[0-9])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
    "iban": r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "social": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\w)|(?<![\w(])\(\d{3}\) ?\d{3}-\d{4}(?!\w)|(?<![\w-])\d{3}-\d{3}-\d{4}(?![\w-])|(?<![\w.+-])(?<![0-9] )[2-9]\d{2}(?: \d{3} |\.\d{3}\.)\d{4}(?! ?\d|[\w-])",
    "card": r"(?<![\w.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?![\w-])",
    "cloud_key": r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)",
}

ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

#: In texts that name a person, every word that could be part of a name is looked at too.
ANY_OR_NAME = rf"{ANY}|(?<![\p{{L}}\p{{N}}_]){NAME_WORD}"

#: What every text with a mention holds somewhere; quick to look for.
SIGNS = f"[0-9@=:]|{MALE_TITLES}|{FEMALE_TITLES}|{OTHER_TITLES}"

#: Syllables of invented names, one for each hexadecimal digit, by script.
LATIN = ("ba", "de", "ki", "lo", "mu", "na", "re", "si", "to", "vu", "ma", "le", "ri", "do", "la", "ne")
CYRILLIC = ("ба", "де", "ки", "ло", "му", "на", "ре", "си", "то", "ву", "ма", "ле", "ри", "до", "ла", "не")

#: Draws for one value after which a clash is an error.  Surrogates grow with the draws, so it takes a fault to get there.
MAX_DRAWS = 50

KIND = rf"""
    case when secret then 'secret'
         when mention like '%@%' then 'email'
         when mention rlike r'^[0-9]+[.][0-9]+[.][0-9]+[.][0-9]+$' then 'ip'
         when mention rlike r'^AKIA[0-9A-Z]{{16}}$' then 'cloud_key'
         when mention rlike r"^[\p{{L}}'’-]+$" then 'name'
         when mention rlike r'^[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}$' then 'social'
         when mention like '%:%' then 'ipv6'
         when mention rlike r'^[A-Z]' then 'iban'
         when mention rlike r'^([0-9]{{13,19}}|[0-9]{{4}}([ -][0-9]{{4}}){{3}})$' then 'card'
         else 'phone' end"""

CANONICAL = """
    case when kind in ('email', 'ipv6', 'name') then lower(mention)
         when kind in ('card', 'phone', 'social', 'iban') then regexp_replace(mention, '[^0-9A-Z]', '')
         else mention end"""

#: Whether a word is a family name, or the given name of a man or woman; after other titles its last letter decides.
ROLE = rf"""
    case when at = size(words) - 1 then 'family'
         when person rlike r'^({MALE_TITLES})\b' then 'man'
         when person rlike r'^({FEMALE_TITLES})\b' then 'woman'
         when word rlike '[aая]$' then 'woman'
         else 'man' end"""

#: The i-th byte of the hash, from 0.
BYTE = "int(conv(substr(_h, 1 + 2 * ({} % 32), 2), 16, 10))"

#: Characters of a value replaced by others of their class; ``hex`` values stay hexadecimal.
SHAPED = f"""
    array_join(transform(split({{0}}, ''), (c, i) -> case
        when c between '0' and '9' then string({BYTE.format("(i + 1)")} % 10)
        when c between 'a' and 'z' then char(97 + {BYTE.format("(i + 1)")} % if(left({{0}}, 64) rlike '^[0-9a-f]+$', 6, 26))
        when c between 'A' and 'Z' then char(65 + {BYTE.format("(i + 1)")} % 26)
        when c rlike r'[\\p{{{{L}}}}\\p{{{{M}}}}\\p{{{{N}}}}]' then char(97 + {BYTE.format("(i + 1)")} % 26)
        else c end), '')"""

#: Characters added to surrogates that clashed several times, one more for each draw.
MORE = "right(_h, greatest(0, draw - 3))"

#: Private addresses, then reserved ones, then private IPv6 addresses.
ADDRESS = f"""
    case when draw < 8 then concat_ws('.', if(draw < 4, 10, 240 + {BYTE.format("3")} % 16), {BYTE.format("0")}, {BYTE.format("1")}, {BYTE.format("2")})
         else regexp_replace(concat('fd', left(_h, 30)), '(....)(?=.)', '$1:') end"""

LUHN = """
    aggregate(sequence(1, length({0})), 0, (sum, i) -> sum + int(substr(reverse({0}), i, 1)) * (2 - i % 2)
        - if(i % 2 = 0 and substr(reverse({0}), i, 1) >= '5', 9, 0)) % 10"""


#: The remainder by 97 of an account number whose first four characters were moved to its end; 1 if it is valid.
MOD_97 = """
    aggregate(filter(split(concat(substr({0}, 5), left({0}, 4)), ''), c -> c <> ''), 0, (rest, c) ->
        if(c between '0' and '9', rest * 10 + ascii(c) - 48, rest * 100 + ascii(c) - 55) % 97)"""


def _name(syllables: tuple[str, ...], man: str, woman: str, family: str) -> str:
    """SQL: an invented name with the ending of its kind."""
    listed = ", ".join(f"'{s}'" for s in syllables)
    return f"""concat(array_join(transform(sequence(1, if(kind = 'family', 4, 3) + draw), i -> array({listed})[{BYTE.format("i")} % 16]), ''),
        case kind when 'man' then '{man}' when 'woman' then '{woman}' else {family} end)"""


SURROGATE = f"""
    case kind
        when 'email' then concat({SHAPED.format("substring_index(canon, '@', 1)")}, {MORE}, '@',
                                 {SHAPED.format("regexp_extract(canon, '@(.*)[.]', 1)")}, '.example')
        when 'ip' then {ADDRESS}
        when 'phone' then concat(substr(canon, 1, greatest(0, length(canon) - 10)), {SHAPED.format("right(canon, 10)")},
                                 translate({MORE}, 'abcdef', '012345'))
        when 'social' then concat('9', {SHAPED.format("substr(canon, 2)")}, translate({MORE}, 'abcdef', '012345'))
        when 'ipv6' then regexp_replace(concat('fd', left(_h, 30)), '(....)(?=.)', '$1:')
        when 'iban' then concat(left(canon, 2), '00', {SHAPED.format("substr(canon, 5)")})
        when 'card' then concat(substr(canon, 1, 1), {SHAPED.format("substr(canon, 2, length(canon) - 2)")})
        when 'cloud_key' then concat('AKIA', {SHAPED.format("substr(canon, 5)")})
        when 'secret' then concat({SHAPED.format("canon")}, {MORE})
        else if(canon rlike r'[\\p{{IsCyrillic}}]',
                {_name(CYRILLIC, "н", "а", "if(canon rlike '[ая]$', 'ва', 'в')")},
                {_name(LATIN, "n", "a", "'s'")})
    end"""

#: Puts a surrogate into the mention's own layout; characters that it has no place for follow.
WRITTEN = """
    case when surrogate is null then mention
         when kind in ('card', 'phone', 'social', 'iban') then concat(array_join(transform(sequence(1, length(mention)), i ->
              if(substr(mention, i, 1) rlike '[0-9A-Z]',
                 substr(surrogate, length(regexp_replace(substr(mention, 1, i), '[^0-9A-Z]', '')), 1), substr(mention, i, 1))), ''),
              substr(surrogate, length(canon) + 1))
         when kind in ('email', 'man', 'woman', 'family') and length(mention) > 1 and mention = upper(mention) then upper(surrogate)
         when kind in ('man', 'woman', 'family') then initcap(surrogate)
         else surrogate end"""


def _drawn(values: DataFrame, key: str) -> DataFrame:
    """Adds each value's surrogate for its number of draws so far."""
    hashed = values.withColumn("_h", F.sha2(F.concat_ws("\x1f", F.lit(key), "kind", "canon", "draw"), 256))
    drawn = hashed.withColumn("surrogate", F.expr(SURROGATE))
    checked = f"""
        case kind when 'card' then concat(surrogate, (10 - {LUHN.format("concat(surrogate, 0)")}) % 10)
                  when 'iban' then concat(left(surrogate, 2), lpad(98 - {MOD_97.format("surrogate")}, 2, '0'), substr(surrogate, 5))
                  else surrogate end"""
    return drawn.withColumn("surrogate", F.expr(checked)).drop("_h")


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``kind, canon, surrogate`` for distinct values, all surrogates distinct and none a real value."""
    root = scratch_dir(values.sparkSession, "surrogates")
    spark = values.sparkSession
    current = _drawn(values.select("kind", "canon", F.lit(0).alias("draw")), key)
    real = F.col("kind").alias("kind"), F.col("canon").alias("surrogate"), F.lit(True).alias("_real")
    for draw in range(MAX_DRAWS):
        current.write.parquet(f"{root}/{draw}")
        current = spark.read.parquet(f"{root}/{draw}")
        nth = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("draw", "canon"))
        checked = current.withColumn("_nth", nth).join(current.select(*real), ["kind", "surrogate"], "left")
        clashes = checked.where((F.col("_nth") > 1) | F.col("_real"))
        if clashes.isEmpty():
            return current.select("kind", "canon", "surrogate")
        again = F.when((F.col("_nth") > 1) | F.col("_real"), F.col("draw") + 1).otherwise(F.col("draw"))
        current = _drawn(checked.select("kind", "canon", again.alias("draw")), key)
    raise RuntimeError(f"surrogates still clash after {MAX_DRAWS} draws")


def has_mentions(text: str) -> Column:
    return F.coalesce(F.when(F.col(text).rlike(SIGNS), F.col(text).rlike(f"{ANY}|{PERSON}")), F.lit(False))


def _name_words(persons: DataFrame) -> DataFrame:
    """``_text_id, canon, role`` for each word of the names in a text; mentions of two words tell best what a word is."""
    named = persons.withColumn("words", F.split(F.regexp_replace("person", f"^{BEFORE_NAME}", ""), " "))
    words = named.select("_text_id", "person", "words", F.posexplode("words").alias("at", "word"))
    known = F.struct(F.size("words") == 1, F.col("person").rlike(f"^({OTHER_TITLES})\\b"), F.expr(ROLE).alias("role"))
    return words.groupBy("_text_id", F.lower("word").alias("canon")).agg(F.min(known)["role"].alias("role"))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every mention in ``text`` replaced, and ``n_replaced``, the number of replacements.

    Finds mail and IP addresses, phone, social security, bank account and
    payment-card numbers (the last two if their check digits are right), cloud
    keys, values of passwords and tokens, and names after a title.  The words of
    such a name are replaced wherever they stand in the same text with a capital
    letter, each counted by itself.  Texts without any, null and empty ones are
    returned as they are, and repeated rows stay.  Other columns are kept; one
    named ``n_replaced`` is replaced.  Whoever knows ``key`` can test guesses, so it
    may not be empty.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    spark = docs.sparkSession
    names = [c for c in docs.columns if c != "n_replaced"]
    docs = docs.select(*names)
    root = scratch_dir(spark, "mentions")

    def each(person: Column, matches: Callable[[str], Column]) -> Column:
        return F.when(person, matches(ANY_OR_NAME)).otherwise(matches(ANY))

    named = F.col("text").rlike(PERSON)
    found = docs.where(has_mentions("text")).select(
        F.struct(*names).alias("_row"),
        F.sha2("text", 256).alias("_text_id"),
        F.regexp_extract_all("text", F.lit(PERSON), F.lit(0)).alias("persons"),
        each(named, lambda p: F.regexp_extract_all("text", F.lit(p), F.lit(0))).alias("mention"),
        F.transform(each(named, lambda p: F.regexp_extract_all("text", F.lit(p), F.lit(1))), lambda s: s != "").alias("secret"),
    )
    found.write.parquet(root)
    found = spark.read.parquet(root)

    words = _name_words(found.select("_text_id", F.explode("persons").alias("person")).distinct())
    mentions = found.select("_text_id", F.posexplode(F.arrays_zip("mention", "secret")).alias("nth", "m"))
    mentions = mentions.select("_text_id", "nth", "m.*").distinct()
    mentions = mentions.withColumn("kind", F.expr(KIND)).withColumn("canon", F.expr(CANONICAL))
    mentions = mentions.join(words.withColumn("kind", F.lit("name")), ["_text_id", "kind", "canon"], "left")
    mentions = mentions.withColumn("kind", F.coalesce("role", "kind")).drop("role")
    valid = f"""
        case kind when 'name' then false
                  when 'card' then {LUHN.format("canon")} = 0
                  when 'iban' then {MOD_97.format("canon")} = 1
                  else true end"""
    real = mentions.where(valid).select("kind", "canon").distinct()
    written = mentions.join(assign_surrogates(real, key), ["kind", "canon"], "left").select(
        "_text_id", F.struct("nth", F.expr(WRITTEN).alias("put"), F.col("surrogate").isNotNull().alias("new")).alias("m")
    )
    written = written.groupBy("_text_id").agg(F.sort_array(F.collect_list("m")).alias("_written"))
    parts = each(F.size("persons") > 0, lambda p: F.split(F.col("_row.text"), p, -1))
    text = F.array_join(
        F.flatten(F.zip_with(parts, F.col("_written.put"), lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), ""
    )
    n_replaced = F.size(F.filter("_written", lambda m: m["new"])).alias("n_replaced")
    replaced = found.join(written, "_text_id").select(*[text.alias(c) if c == "text" else F.col("_row")[c].alias(c) for c in names], n_replaced)
    return docs.where(~has_mentions("text")).withColumn("n_replaced", F.lit(0)).unionByName(replaced)
