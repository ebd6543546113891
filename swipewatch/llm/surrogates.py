"""Synthetic values that match the kind, script and format of real ones, derived from a secret key."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.llm.columns import let
from swipewatch.llm.entities import (
    CARD,
    CASELESS_KINDS,
    EMAIL,
    GROUPED_KINDS,
    IBAN,
    IPV4,
    NAME,
    PHONE,
    SSN,
)
from swipewatch.llm.names import GIVEN, LATIN, SCRIPTS, Script
from swipewatch.sources.workspace import materialize

MAX_ATTEMPTS = 64
# A format such as 1.2.3.4 may have too few values for all its entities, so it is widened after this many attempts.
_FORMAT_PRESERVING_ATTEMPTS = 12
# Number of attempts to replace a common given name with another one before falling back to a synthetic name.
_NAME_LIST_ATTEMPTS = 2


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct (``kind``, ``identity``), given its ``role``.

    A surrogate differs from all other surrogates and all real values of its kind. On a collision, real values take
    priority, then earlier attempts, then the smaller identity; the remaining entities are retried.
    """
    pending = entities = materialize(entities.select("kind", "identity", "role"))
    reserved = entities.withColumns(
        {"attempt": F.lit(-1), "surrogate": F.col("identity")}
    )
    priority_window = Window.partitionBy("kind", "surrogate").orderBy(
        "attempt", "identity"
    )
    seed = F.sha2(
        F.concat_ws("\x00", F.lit(secret), "kind", "attempt", "identity"), 256
    )
    surrogate = let(seed, _generate_surrogate)
    for attempt in range(MAX_ATTEMPTS):
        candidates = pending.withColumn("attempt", F.lit(attempt)).withColumn(
            "surrogate", surrogate
        )
        ranked = materialize(
            reserved.unionByName(candidates).withColumn(
                "won", F.row_number().over(priority_window) == 1
            )
        )
        reserved = ranked.filter("won").drop("won")
        pending = ranked.filter("not won").select(entities.columns)
        if pending.count() == 0:
            return reserved.filter(F.col("attempt") >= 0).select(
                "kind", "identity", "surrogate"
            )
    raise RuntimeError(f"some entities still collide after {MAX_ATTEMPTS} attempts")


def match_format(surrogate: Column, kind: Column, value: Column) -> Column:
    """Format a surrogate to match the punctuation or letter case of the original ``value``."""

    def prepend_separator(separator: Column, char: Column) -> Column:
        return F.concat_ws("", separator, char)

    def match_case(original_char: Column, char: Column) -> Column:
        return F.when(original_char != F.lower(original_char), F.upper(char)).otherwise(
            char
        )

    with_separators = F.zip_with(
        F.split(value, r"\p{Alnum}"), _characters(surrogate), prepend_separator
    )
    return (
        F.when(kind == NAME, F.initcap(surrogate))
        .when(kind.isin(*GROUPED_KINDS), F.array_join(with_separators, ""))
        .when(
            kind.isin(*CASELESS_KINDS),
            F.array_join(
                F.zip_with(*map(_characters, (value, surrogate)), match_case), ""
            ),
        )
        .otherwise(surrogate)
    )


def _generate_surrogate(seed: Column) -> Column:
    kind, identity = F.col("kind"), F.col("identity")
    padding = F.repeat(F.lit("0"), F.col("attempt") - _FORMAT_PRESERVING_ATTEMPTS + 1)
    # Preserve the first digit, which identifies the card network or marks a trunk prefix.
    number = F.concat(
        F.left(identity, F.lit(1)),
        _randomize_characters(F.concat(padding, F.substr(identity, F.lit(2))), seed),
    )
    tld = F.regexp_extract(identity, r"\.[^.]*$", 0)
    address_without_tld = F.left(identity, F.length(identity) - F.length(tld))
    return (
        F.when(
            kind == NAME,
            F.coalesce(*[_generate_name(script, seed) for script in SCRIPTS]),
        )
        .when(
            kind == EMAIL,
            F.concat(
                _randomize_characters(F.concat(padding, address_without_tld), seed), tld
            ),
        )
        .when(kind.isin(PHONE, SSN), number)
        .when(kind == CARD, let(F.regexp_replace(number, r"\d$", ""), _with_luhn_digit))
        .when(
            kind == IBAN,
            let(_randomize_characters(F.substr(identity, F.lit(5)), seed), _build_iban),
        )
        .when(kind == IPV4, _generate_ipv4(seed))
        .otherwise(_randomize_characters(F.concat(padding, identity), seed))
    )


def _characters(text: Column) -> Column:
    return F.split(text, "")


def _random_int(limit: Column | int, seed: Column, salt: Column | str) -> Column:
    """Return a deterministic pseudorandom integer in [0, ``limit``). Each ``salt`` gives an independent value."""
    return F.pmod(F.xxhash64(seed, F.lit(salt)), F.lit(limit)).cast("int")


def _random_choice(choices: list[str], seed: Column, salt: Column | str) -> Column:
    return F.split(F.lit(" ".join(choices)), " ")[_random_int(len(choices), seed, salt)]


def _randomize_characters(template: Column, seed: Column) -> Column:
    """Replace digits with random digits and letters with random letters of the same script and case. Hex stays hex."""

    def randomize_char(char: Column, position: Column, is_hex: Column) -> Column:
        alphabet = F.when(char.rlike(r"\d"), string.digits).when(is_hex, "abcdef")
        for script in SCRIPTS:
            alphabet = alphabet.when(
                char.rlike(rf"\p{{Is{script.name}}}"), script.alphabet
            )
        alphabet = alphabet.otherwise(LATIN.alphabet)
        random_char = let(
            alphabet,
            lambda letters: F.substr(
                letters, _random_int(F.length(letters), seed, position) + 1, F.lit(1)
            ),
        )
        when_uppercase = F.when(char.rlike(r"\p{Lu}"), F.upper(random_char))
        return when_uppercase.when(char.rlike(r"[\p{L}\d]"), random_char).otherwise(
            char
        )

    def randomize_all(is_hex: Column) -> Column:
        return F.transform(
            _characters(template),
            lambda char, position: randomize_char(char, position, is_hex),
        )

    return F.array_join(let(template.rlike(r"^[\p{XDigit}:]++$"), randomize_all), "")


def _generate_name(script: Script, seed: Column) -> Column:
    """Generate a name with the same role (name part and gender) as the original.

    Returns null if the original is not in ``script``, except for Latin, which is the fallback for unknown scripts.
    """
    role = F.col("role")
    identity = F.col("identity")
    attempt = F.col("attempt")
    candidates = []
    for gender, names in script.given_names.items():
        common_names = [name.lower() for name in names]
        use_common_name = (
            identity.isin(common_names)
            & (role == f"{GIVEN} {gender}")
            & (attempt < _NAME_LIST_ATTEMPTS)
        )
        candidates.append(
            F.when(use_common_name, _random_choice(common_names, seed, "name"))
        )

    syllables = [
        consonant + vowel for consonant in script.consonants for vowel in script.vowels
    ]
    positions = F.sequence(F.lit(1), 2 + F.floor(attempt / 3))
    stem = F.array_join(
        F.transform(
            positions, lambda position: _random_choice(syllables, seed, position)
        ),
        "",
    )
    suffixes = [
        F.when(role == " ".join(key), _random_choice(choices, seed, "end"))
        for key, choices in script.endings.items()
    ]
    name = F.coalesce(*candidates, F.concat(stem, F.coalesce(*suffixes)))
    return (
        name
        if script is LATIN
        else F.when(identity.rlike(rf"^\p{{Is{script.name}}}"), name)
    )


def _with_luhn_digit(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, F.translate(digit, string.digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(_characters(F.reverse(digits)), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(digits, F.pmod(-total, F.lit(10)).cast("string"))


def _build_iban(account: Column) -> Column:
    """Build an IBAN from the original country code, ISO 7064 MOD 97-10 check digits, and ``account``."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    country_code = F.left("identity", F.lit(2))
    remainder = F.aggregate(
        _characters(F.concat(account, country_code, F.lit("00"))),
        F.lit(0),
        update_remainder,
    )
    return F.concat(
        country_code, F.lpad((98 - remainder).cast("string"), 2, "0"), account
    )


def _generate_ipv4(seed: Column) -> Column:
    def randomize_octet(octet: Column, position: Column) -> Column:
        random_octet = (
            F.when(
                F.col("attempt") >= _FORMAT_PRESERVING_ATTEMPTS,
                _random_int(256, seed, position),
            )
            .when(F.length(octet) == 3, 100 + _random_int(156, seed, position))
            .when(F.length(octet) == 2, 10 + _random_int(90, seed, position))
            .otherwise(_random_int(10, seed, position))
        )
        return random_octet.cast("string")

    return F.array_join(F.transform(F.split("identity", r"\."), randomize_octet), ".")
