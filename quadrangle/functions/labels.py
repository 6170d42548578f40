"""Display labels for the institution codes."""

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at

# The published definitions of the control and region codes.
CODE_LABELS = {
    "control": {1: "Public", 2: "Private Nonprofit", 3: "Private For-Profit"},
    "region": {
        0: "US Service Schools",
        1: "New England",
        2: "Mid East",
        3: "Great Lakes",
        4: "Plains",
        5: "Southeast",
        6: "Southwest",
        7: "Rocky Mountains",
        8: "Far West",
        9: "Outlying Areas",
    },
}


def label(column: str) -> Column:
    """Look up the label for a ``control`` or ``region`` code; null if the code is unknown."""
    entries = [lit(item) for entry in CODE_LABELS[column].items() for item in entry]
    return try_element_at(create_map(*entries), column)
