"""Detect PII and secrets in text using regular expressions and a list of given names."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipewatch.llm.columns import KEY, all_matches, let
from swipewatch.llm.names import FAMILY, FEMALE, GIVEN, MALE, TITLES

NAME, EMAIL, PHONE, CARD, SSN, IBAN, IPV4, IPV6, SECRET = (
    "name email phone card ssn iban ipv4 ipv6 secret".split()
)
# Entity kinds that are compared ignoring punctuation and ignoring case, respectively.
GROUPED_KINDS = (PHONE, CARD, SSN, IBAN)
CASELESS_KINDS = (NAME, EMAIL, IPV6)


@dataclass(frozen=True)
class EntityPattern:
    """Regexes for one format of an entity ``kind``: the ``value`` to replace and a prefix (``lead``) to preserve."""

    kind: str
    value: str
    lead: str = ""


_START = r"(?<![\p{LC}\d])"
_END = r"(?![\p{LC}\d])"
# A number that continues after a dot or a dash is something else, such as a version.
_NUMBER_START = r"(?=[\d(+])(?<!\d[.-])"
_NUMBER_END = r"(?![.-]\d)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_NAME_WORD = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"

ENTITY_PATTERNS = (
    EntityPattern(
        EMAIL,
        r"[\p{LC}\d][\p{LC}\d._%+-]{0,63}+@(?:[\p{LC}\d-]{1,63}+\.){1,8}\p{LC}{2,24}",
    ),
    EntityPattern(
        SECRET,
        r"""(?=[^\s"',;<&]{0,64}\d)[^\s"',;<&]{5,}[^\s"',;<&.)]""",
        lead=r"""(?i:password|passwd|secret|token|api[_-]?key|access[_-]?key)["']? ?[:=] ?["']?""",
    ),
    EntityPattern(SECRET, r"[A-Z\d]{16}", lead="AKIA|ASIA"),
    EntityPattern(SECRET, r"[A-Za-z\d][\w-]{19,}", lead=r"gh[opsu]_|sk-|xox[abp]-"),
    EntityPattern(IBAN, r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?"),
    EntityPattern(
        CARD,
        rf"{_NUMBER_START}(?:[2-9]\d{{3}}(?:[ -]?\d{{4}}){{3}}|3[47]\d\d[ -]?\d{{6}}[ -]?\d{{5}}){_NUMBER_END}",
    ),
    EntityPattern(SSN, rf"{_NUMBER_START}\d{{3}}-\d\d-\d{{4}}{_NUMBER_END}"),
    EntityPattern(IPV4, rf"{_NUMBER_START}{_OCTET}(?:\.{_OCTET}){{3}}{_NUMBER_END}"),
    EntityPattern(IPV6, r"\p{XDigit}{1,4}+(?::\p{XDigit}{1,4}+){7}"),
    EntityPattern(
        PHONE,
        rf"(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[.-]\d{{4}}{_NUMBER_END}",
        rf"{_NUMBER_START}(?:\+?1[ .-]?)?",
    ),
    EntityPattern(
        PHONE, rf"(?:\)?[ .-]?\(?\d){{7,12}}{_NUMBER_END}", lead=r"\+(?:[17]|\d\d)"
    ),
)


def with_pattern(has_people: Column, apply_regex: Callable[[str], Column]) -> Column:
    """Apply the regex that ``find_mentions`` uses. Where ``has_people`` is true, it also matches capitalised words."""
    entity_regex = "|".join(
        f"(?:{pattern.lead}){pattern.value}" for pattern in ENTITY_PATTERNS
    )
    with_names = apply_regex(f"{_START}(?:{entity_regex}|{_NAME_WORD}){_END}")
    return F.when(has_people, with_names).otherwise(
        apply_regex(f"{_START}(?:{entity_regex}){_END}")
    )


def find_mentions(documents: DataFrame, given_names: Mapping[str, str]) -> DataFrame:
    """Return one row per ``with_pattern`` match in the ``text`` of keyed documents.

    Each match has its index in the text (``number``), ``kind``, ``lead``, ``value`` and ``identity``, the normalized
    form shared by all spellings of the value. Names also have a ``role``: given or family name, plus gender. ``kind``
    is null for a capitalised word that is not a name.

    A person is detected as a title or a known given name followed by capitalised words. Each of these words then
    counts as a name wherever it occurs in the same text.
    """
    titles = "|".join(sum(TITLES.values(), []))
    known = "|".join(map(re.escape, given_names)) or "(?!)"
    person_regex = rf"{_START}(?=\p{{Lu}})(?:(?:{titles})\.?(?: {_NAME_WORD})?|{known})(?: {_NAME_WORD}){{1,2}}{_END}"
    full_names = F.array_distinct(all_matches(F.col("text"), person_regex))

    def extract_matches(names: Column) -> Column:
        def annotate(match: Column) -> Column:
            role = F.get(
                names, (F.array_position(names.word, match) - 1).cast("int")
            ).role
            return F.struct(
                match.alias("match"),
                role.alias("role"),
                (F.size(names) > 0).alias("has_people"),
            )

        return F.transform(
            with_pattern(
                F.size(names) > 0, lambda regex: all_matches(F.col("text"), regex)
            ),
            annotate,
        )

    names = F.flatten(
        F.transform(full_names, lambda full_name: _name_words(full_name, given_names))
    )
    matches = documents.select(
        *KEY, F.posexplode(let(names, extract_matches)).alias("number", "found")
    )
    parsed = matches.select(
        *KEY,
        "number",
        "found.role",
        "found.has_people",
        _parse_match(F.col("found")).alias("parts"),
    )
    kind = F.col("parts.kind")
    value = F.col("parts.value")
    normalized_value = (
        F.when(kind.isin(*GROUPED_KINDS), F.regexp_replace(value, r"\P{Alnum}", ""))
        .when(kind.isin(*CASELESS_KINDS), F.lower(value))
        .otherwise(value)
    )
    return parsed.select(
        *KEY,
        "number",
        "has_people",
        "role",
        "parts.*",
        normalized_value.alias("identity"),
    )


def _name_words(full_name: Column, given_names: Mapping[str, str]) -> Column:
    """Split a full name into (``word``, ``role``) structs. As a fallback, gender is inferred from the name's suffix."""

    def lookup_gender(word: Column, words_by_gender: Mapping[str, list[str]]) -> Column:
        return F.when(word.isin(words_by_gender[FEMALE]), FEMALE).when(
            word.isin(words_by_gender[MALE]), MALE
        )

    known_names = {
        gender: [name for name in given_names if given_names[name] == gender]
        for gender in (FEMALE, MALE)
    }
    tokens = F.split(full_name, r"\.? ")
    words = F.filter(tokens, lambda token: ~token.isin(sum(TITLES.values(), [])))
    suffix_gender = F.when(full_name.rlike("[aаяαη]$"), FEMALE).otherwise(MALE)
    gender = F.coalesce(
        lookup_gender(tokens[0], TITLES),
        lookup_gender(F.get(words, 0), known_names),
        suffix_gender,
    )

    def with_role(word: Column, index: Column) -> Column:
        word_gender = lookup_gender(word, known_names)
        part = F.when(
            word_gender.isNull() & (index == F.size(words) - 1), FAMILY
        ).otherwise(GIVEN)
        return F.struct(
            word.alias("word"),
            F.concat_ws(" ", part, F.coalesce(word_gender, gender)).alias("role"),
        )

    return F.transform(words, with_role)


def _parse_match(mention: Column) -> Column:
    """Parse a match into ``kind``, ``lead`` and ``value`` using the first entity pattern that fully matches it."""

    def to_struct(kind: Column, lead: Column, value: Column) -> Column:
        return F.struct(kind.alias("kind"), lead.alias("lead"), value.alias("value"))

    def try_parse(pattern: EntityPattern) -> Column:
        anchored_regex = rf"^({pattern.lead})({pattern.value})\z"
        groups = [
            F.regexp_extract(mention.match, anchored_regex, group) for group in (1, 2)
        ]
        return F.when(
            mention.match.rlike(anchored_regex), to_struct(F.lit(pattern.kind), *groups)
        )

    return F.coalesce(
        *map(try_parse, ENTITY_PATTERNS),
        to_struct(F.when(mention.role.isNotNull(), NAME), F.lit(""), mention.match),
    )
