"""Column names and label encodings shared by all sample tables."""

# The ten traits of a cell nucleus, each reported as mean, standard error and worst value.
TRAITS = (
    "radius",
    "texture",
    "perimeter",
    "area",
    "smoothness",
    "compactness",
    "concavity",
    "concave_points",
    "symmetry",
    "fractal_dimension",
)
STATISTICS = ("mean", "se", "worst")
MEASUREMENTS = tuple(
    f"{trait}_{statistic}" for statistic in STATISTICS for trait in TRAITS
)

# Diagnosis codes and their class labels: benign is negative, malignant is positive.
LABELS = {"B": 0, "M": 1}

# Spreadsheets name the column after a trailing comma "Unnamed: <position>".
UNNAMED_PATTERN = "unnamed"

# Column that holds the unparseable lines in a table read from CSV.
MALFORMED_LINE = "malformed_line"
