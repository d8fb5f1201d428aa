"""Crisis type labels for posts, and their display styles."""

NO_CRISIS = "none"

# Crisis types, in the order they are passed to the classifier.
CRISIS_TYPES = (
    "natural_disaster",
    "terrorist_attack",
    "cyberattack",
    "pandemic",
    "war",
    "financial_crisis",
    "civil_unrest",
    "infrastructure_failure",
    "environmental_crisis",
    "crime",
)

LABELS = (*CRISIS_TYPES, NO_CRISIS)

# Icon and color class of a feed card, by crisis type.
CARD_STYLES = {
    "natural_disaster": ("🌪️", "warning"),
    "terrorist_attack": ("🔫", "danger"),
    "cyberattack": ("💻", "primary"),
    "pandemic": ("🦠", "info"),
    "war": ("🚨", "danger"),
    "financial_crisis": ("📉", "info"),
    "civil_unrest": ("🔥", "dark"),
    "infrastructure_failure": ("🏗️", "light"),
    "environmental_crisis": ("🌿", "success"),
    "crime": ("🚓", "secondary"),
}
DEFAULT_CARD_STYLE = ("⚠️", "secondary")
