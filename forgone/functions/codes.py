"""Column expressions for parsing and validating ledger IDs, codes and file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_INDUSTRY_CODE = "00000"
NO_SECTION = "Z"
INVALID_GROUP = "invalid"
DECLARED = "Declared"
IMPORT_DUTY = "Import duty"
IMPORT_CONTRIBUTION = "Import contribution"

# Maps each section of the official industry classification to its inclusive division range.
SECTION_DIVISIONS = {
    "A": ("01", "03"),
    "B": ("05", "09"),
    "C": ("10", "33"),
    "D": ("35", "35"),
    "E": ("36", "39"),
    "F": ("41", "43"),
    "G": ("45", "47"),
    "H": ("49", "53"),
    "I": ("55", "56"),
    "J": ("58", "63"),
    "K": ("64", "66"),
    "L": ("68", "68"),
    "M": ("69", "75"),
    "N": ("77", "82"),
    "O": ("84", "84"),
    "P": ("85", "85"),
    "Q": ("86", "88"),
    "R": ("90", "93"),
    "S": ("94", "96"),
    "T": ("97", "97"),
    "U": ("99", "99"),
}


def extract_group_id(entity_id: str = "entity_id") -> Column:
    """Extract the company group ID: the first 8 characters of an establishment ID."""
    return F.expr(f"substring({entity_id}, 1, 8)")


def is_valid_id(entity_id: str = "entity_id") -> Column:
    """Check whether the ID is exactly 14 digits. Check digits are not verified."""
    return F.expr(rf"{entity_id} RLIKE r'\A[0-9]{{14}}\z'")


def extract_valid_group_id(entity_id: str = "entity_id") -> Column:
    """Extract the company group ID, mapping invalid IDs to :data:`INVALID_GROUP`."""
    return F.when(is_valid_id(entity_id), extract_group_id(entity_id)).otherwise(
        INVALID_GROUP
    )


def extract_file_year(file_name: str = "file_name") -> Column:
    """Extract a ledger file's reporting year, as a string, from its file name prefix."""
    return F.expr(f"substring({file_name}, 1, 4)")


def get_industry_section(industry_code: str = "industry_code") -> Column:
    """Map an industry code to its section by string comparison of its first two characters."""
    division = f"substring({industry_code}, 1, 2)"
    branches = " ".join(
        f"WHEN {division} >= '{first}' AND {division} <= '{last}' THEN '{section}'"
        for section, (first, last) in SECTION_DIVISIONS.items()
    )
    return F.expr(f"CASE {branches} ELSE '{NO_SECTION}' END")


def normalise_waiver_kind(waiver_kind: str = "waiver_kind") -> Column:
    """Normalise to one of the three waiver kinds, defaulting to import contribution."""
    branches = " ".join(
        f"WHEN startswith({waiver_kind}, '{kind}') THEN '{kind}'"
        for kind in (DECLARED, IMPORT_DUTY)
    )
    return F.expr(f"CASE {branches} ELSE '{IMPORT_CONTRIBUTION}' END")
