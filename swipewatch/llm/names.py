"""Reference data for detecting personal names and generating similar surrogate names."""

from collections.abc import Mapping
from dataclasses import dataclass

FEMALE, MALE = "female", "male"
GIVEN, FAMILY = "given", "family"

# Honorifics, keyed by the gender they imply.
TITLES = {
    FEMALE: "Mrs Ms Miss Madam Mme Mlle Madame Frau Sra Señora Doña Госпожа Κυρία".split(),
    MALE: "Mr Sir Monsieur Herr Sr Señor Господин Κύριος".split(),
    None: "Dr Prof".split(),
}


@dataclass(frozen=True)
class Script:
    """A writing system: its Unicode script name, letters, common given names by gender, and typical name suffixes."""

    name: str
    alphabet: str
    consonants: str
    vowels: str
    given_names: Mapping[str, list[str]]
    endings: Mapping[tuple[str, str], list[str]]


LATIN = Script(
    "Latin",
    "abcdefghijklmnopqrstuvwxyz",
    "bdfghklmnprstv",
    "aeiou",
    {
        FEMALE: """Aisha Alice Amanda Ana Angela Anna Anne Barbara Camille Carmen Catherine Charlotte Claire Elena
            Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía
            Margaret Maria Marie Mary Monika Nathalie Olivia Patricia Priya Sarah Sofia Sophie Susan Ursula""".split(),
        MALE: """Ahmed Alexander Andreas Andrew Antonio Carlos Charles Christopher Daniel David Diego Francisco
            François George Hans Henry Jacques James Javier John José Joseph Juan Jürgen Klaus Louis Luis Manuel
            Matthew Michael Miguel Mohammed Nicolas Omar Paul Peter Pierre Rahul Richard Robert Stefan Thomas
            William Wolfgang""".split(),
    },
    {
        (GIVEN, FEMALE): "la na ria lina tte ssa".split(),
        (GIVEN, MALE): "n rd las mir ro nus".split(),
        (FAMILY, FEMALE): "son ler ton rez mann ley".split(),
        (FAMILY, MALE): "son ler ton rez mann ley".split(),
    },
)
CYRILLIC = Script(
    "Cyrillic",
    "абвгдежзиклмнопрстуфхцчшэюя",
    "бвгдзклмнпрст",
    "аеиоу",
    {
        FEMALE: "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
        MALE: "Александр Алексей Андрей Борис Владимир Дмитрий Иван Игорь Михаил Николай Павел Сергей".split(),
    },
    {
        (GIVEN, FEMALE): "на ла рия слава".split(),
        (GIVEN, MALE): "н мир слав лий".split(),
        (FAMILY, FEMALE): "нова рева кина вская".split(),
        (FAMILY, MALE): "нов рев кин вский".split(),
    },
)
GREEK = Script(
    "Greek",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "βγδθκλμνπρστφ",
    "αειο",
    {
        FEMALE: "Αγγελική Αικατερίνη Βασιλική Δήμητρα Ειρήνη Ελένη Μαρία Σοφία".split(),
        MALE: "Αλέξανδρος Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
    },
    {
        (GIVEN, FEMALE): "νία λίνα ρίνη".split(),
        (GIVEN, MALE): "νίκος λέας τρής".split(),
        (FAMILY, FEMALE): "πούλου δάκη ρίδου".split(),
        (FAMILY, MALE): "δόπουλος δάκης ρίδης".split(),
    },
)
SCRIPTS = (CYRILLIC, GREEK, LATIN)

GIVEN_NAMES = {
    name: gender
    for script in SCRIPTS
    for gender, names in script.given_names.items()
    for name in names
}
