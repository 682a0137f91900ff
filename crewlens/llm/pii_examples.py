"""Synthetic labelled sentences for training the default PII model.

If you have your own labelled spans, train on those instead.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    lit,
    pmod,
    regexp_extract_all,
    size,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    xxhash64,
)

from crewlens.llm.expressions import make_struct
from crewlens.llm.pii_candidates import IMPERSONAL_CUES, UNITS

NUM_EXAMPLES = 6000

# Each placeholder in a template is replaced with a random character from its alphabet.
ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}

# Alternatives are pipe-delimited.
_NEUTRAL_PREFIXES = "|~~~~ ~~ |~~~~~~~, ~~~ |~~~~~. "
_NON_PII_PREFIXES = "|".join(
    cue + sep for cue in IMPERSONAL_CUES.split() for sep in (" ", ": ", " no. ")
)
_SECRET_PREFIXES = (
    'password=|Password: |token = "|TOKEN = "|api_key=|secret: |passwd = \''
)
_PHONE_FORMATS = (
    "(###) ###-####|###-###-####|###.###.####|0## ########|0# ## ## ## ##|0###/#######"
)
_CARD_FORMATS = (
    "################|#### #### #### ####|####-####-####-####|3### ###### #####"
)
_DIGEST_FORMATS = "|".join("%" * length for length in (18, 32, 40, 64))

# Each template is (PII kind, prefixes, value formats, suffixes). Negative examples have kind None.
SENTENCE_TEMPLATES = (
    (
        "email",
        _NEUTRAL_PREFIXES,
        "~~~~~ [at] ~~~~ [dot] com|~~~.~~~~#(at)~~~~~.org",
        "",
    ),
    (
        "ip",
        _NEUTRAL_PREFIXES,
        "2001:db8:%%%%:%%%:%%%%:%%:%%%%:%%%%|fe80::%%%%:%%%%:%%%%|2001:db8::%%%%",
        "",
    ),
    ("card", f"{_NEUTRAL_PREFIXES}|card number |Visa ", _CARD_FORMATS, ""),
    ("phone", f"{_NEUTRAL_PREFIXES}|call |Tel. ", _PHONE_FORMATS, ""),
    (
        "phone",
        _NEUTRAL_PREFIXES,
        "+# (###) ###-####|+## ## #### ####|+## (###) #######",
        "",
    ),
    (
        "phone",
        "phone |mobile number |fax |call me ",
        "##########|###-####|#### ####",
        "",
    ),
    ("national_id", f"{_NEUTRAL_PREFIXES}|SSN ", "###-##-####", ""),
    (
        "iban",
        f"{_NEUTRAL_PREFIXES}|IBAN ",
        "DE## #### #### #### #### ##|GB##^^^^##############",
        "",
    ),
    (
        "secret",
        _SECRET_PREFIXES,
        f"{_DIGEST_FORMATS}|{'^' * 40}|{'*' * 24}|~~~~~~##!|********#",
        "",
    ),
    ("secret", _NEUTRAL_PREFIXES, f"AKIA{'^' * 16}|ghp_{'*' * 36}|sk-{'*' * 32}", ""),
    (
        None,
        _NON_PII_PREFIXES,
        f"{_CARD_FORMATS}|###-###-####|###-##-####|##########|97###########",
        "",
    ),
    (None, _NON_PII_PREFIXES, f"{_DIGEST_FORMATS}|^^##^^^^########^^|v#.##.###", ""),
    (
        None,
        _NEUTRAL_PREFIXES,
        "20##-0#-1#|1#.0#.19##|0#/2#/20##|19##-20##|1#:3#:0#|19## 19## 20##",
        "",
    ),
    (
        None,
        _NEUTRAL_PREFIXES,
        "########|##########|##.######|9##.###.###.###|## ### ###|17###########",
        "",
    ),
    (
        None,
        _NEUTRAL_PREFIXES,
        "### ### ###|##.###.###|################",
        " " + UNITS.replace(" ", "| "),
    ),
    (
        None,
        _NEUTRAL_PREFIXES,
        f"{_DIGEST_FORMATS}|~~~~~-~~~~-20##-~~~~~~|get_~~~~~~_~~~~~~_v#|~~~~~~~~~T~~~~~~~",
        "",
    ),
    (
        None,
        _NEUTRAL_PREFIXES,
        "INTERNATIONALISATION|RESPONSIBILITIES|UNCHARACTERISTICALLY",
        "",
    ),
    (
        None,
        '~~~~: |Note: |~~~~~=|~~~ = "',
        "~~~~~~~|~~~~~~~~~~,|~~~~_~~~~#|###.###|T~~~~~",
        "",
    ),
)


def generate_labelled_examples(
    spark: SparkSession, num_examples: int = NUM_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Generate rows of `text` and labelled `spans`, reproducibly on any cluster."""

    def sample_index(num_options: Column | int, *salts: Column) -> Column:
        return pmod(xxhash64(lit(seed), "id", *salts), num_options).cast("int")

    def render_field(name: str) -> Column:
        def render_char(symbol: Column, i: Column) -> Column:
            alphabet = coalesce(try_element_at(alphabets, symbol), symbol)
            return substring(
                alphabet, sample_index(F.length(alphabet), lit(name), i) + 1, 1
            )

        formats = split(col("sentence")[name], r"\|")
        symbols = regexp_extract_all(
            formats[sample_index(size(formats), lit(name))], lit("."), 0
        )
        return array_join(transform(symbols, render_char), "").alias(name)

    alphabets = create_map(
        *(lit(part) for entry in ALPHABETS.items() for part in entry)
    )
    templates = array(
        *(struct(*map(lit, template)) for template in SENTENCE_TEMPLATES)
    ).cast("array<struct<kind: string, before: string, value: string, after: string>>")
    df = spark.range(num_examples).withColumn(
        "sentence", templates[sample_index(len(SENTENCE_TEMPLATES))]
    )
    df = df.select("sentence.kind", *map(render_field, ("before", "value", "after")))
    start = F.length("before")
    span = make_struct(kind=col("kind"), start=start, end=start + F.length("value"))
    return df.select(
        concat("before", "value", "after").alias("text"),
        F.filter(array(span), lambda x: x["kind"].isNotNull()).alias("spans"),
    )
