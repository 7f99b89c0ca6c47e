"""Given and family names by script, used for name detection and surrogate generation."""

from typing import NamedTuple


class NameStyle(NamedTuple):
    """Name lists for one script, stored as space-separated words.

    Attributes:
        letters: Regex matching the script's letters.
        family: Family names in their male form.
        family_endings: Mapping from male family name suffixes to their female equivalents.
        syllables: Syllables combined with ``endings`` (female, male) to generate synthetic names.
    """

    letters: str
    female: str
    male: str
    family: str
    family_endings: dict[str, str]
    syllables: str
    endings: tuple[str, str]


# Common names, followed by titles that indicate a name and often its gender.
LATIN = NameStyle(
    letters=r"\p{IsLatin}",
    female=(
        "Alice Amelia Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Greta Hannah "
        "Isabel Jane Jennifer Julia Laura Linda Lucia Maria Marie Mary Olivia Patricia Sarah Sofia "
        "Sophie Susan Ursula"
    ),
    male=(
        "Andrew Antonio Bob Carlos Charles Daniel David Diego François George Hans Henry Jacques "
        "James Javier John José Juan Klaus Lukas Michael Oliver Pablo Paul Peter Pierre Richard "
        "Robert Thomas William"
    ),
    family=(
        "Alvarez Baker Becker Bennett Carter Dubois Fischer Fontaine Foster Herrera Hoffmann "
        "Keller Lambert Mercier Molina Morgan Navarro Porter Romero Turner"
    ),
    family_endings={},
    syllables="ba be da do fa fe ka ki la li ma mi na no ra ri sa se ta vi",
    endings=("na", "ron"),
)
CYRILLIC = NameStyle(
    letters=r"\p{IsCyrillic}",
    female="Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    male="Александр Алексей Андрей Дмитрий Иван Михаил Николай Павел Пётр Сергей",
    family="Волков Зайцев Козлов Лебедев Морозов Новиков Орлов Соколов",
    family_endings={
        "ов": "ова",
        "ев": "ева",
        "ёв": "ёва",
        "ин": "ина",
        "ын": "ына",
        "кий": "кая",
    },
    syllables="ба ве да до ка ки ла ли ма ми на но ра ри са се та ви",
    endings=("на", "слав"),
)
GREEK = NameStyle(
    letters=r"\p{IsGreek}",
    female="Άννα Βασιλική Δήμητρα Ειρήνη Ελένη Κατερίνα Μαρία Σοφία",
    male="Ανδρέας Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Πέτρος Χρήστος",
    family="Αλεξόπουλος Βλάχος Δημόπουλος Μακρόπουλος Νικολόπουλος Σταυρόπουλος",
    family_endings={"ος": "ου", "ης": "η", "ας": "α"},
    syllables="βα δε δο κα κι λα λι μα μι να νο ρα ρι τα",
    endings=("να", "νος"),
)
STYLES = (LATIN, CYRILLIC, GREEK)

FEMALE_TITLES = "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа Κυρία"
MALE_TITLES = "Mr Herr Monsieur Señor Sr Господин Κύριος"
NEUTRAL_TITLES = "Dr Prof"
# Unlisted given names are classified as female if they match this suffix pattern.
FEMALE_ENDING = "[aаяαη]$"

# Stop words: often capitalized but rarely names. Supplemented by the corpus's lowercase words.
COMMON_WORDS = (
    "The This That These An And But If In On At To For From With When Then Later Dear Hello Hi "
    "New North South East West Saint Street Avenue Road City County States University Press "
    "Company Inc Ltd Foundation License Version Copyright"
)
