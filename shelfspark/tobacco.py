"""Tobacco domain constants, used as defaults for operator parameters."""

# Brands sold under names that laboratory reports may not list.
BRAND_ALIASES = (
    "ALL AMERICAN VALUE",
    "ALL-AMERICAN VALUE",
    "AMERICAN VALUE",
    "PENNIK SAVER",
)

# Discount brands, flagged in the reconstructed laboratory report.
VALUE_BRANDS = (
    "BEST BUY",
    "BARGAIN BUY",
    "ALL AMERICAN VALUE",
    "ALL-AMERICAN VALUE",
    "AMERICAN VALUE",
    "THRIVO VALUE",
)

# Brands excluded from the pooled panel.
EXCLUDED_BRANDS = ("DORAL", "KESTRAVO")

# Placeholder values for an unknown brand.
UNCLEAR_BRANDS = ("", "NA", "N/A", "UNK", "UNKNOWN")

# Pattern and labels for the header row of a printed yield table.
TABLE_HEADER_PATTERN = r"\bbrand\s+name\b.*\bdescription\b.*\btar\b.*\bnic\b.*\bco\b"
HEADER_LABELS = ("brand", "name", "description", "tar", "nic", "co")

# A printed measurement: a number, an upper bound such as <0.5, or NA.
MEASUREMENT_PATTERN = r"<?[0-9]+(\.[0-9]+)?|NA"

# Tokens that describe a product variant and therefore mark the end of a brand name.
BRAND_STOP_WORDS = tuple("""
    100 KING KINGS REG REGULAR HP SP F NF FF FULL FLAVOR LIGHT LT ULTRA ULTRA-LT ULTIMA MILD
    MENTHOL DLX DELUXE SPECIAL SUP SLIM SUPERSLIM SUPER BOX BOXES GENERIC
    """.split())

# Cigarette lengths and pack types; the first matching pattern takes precedence.
SIZE_PATTERNS = {"100": r"(?<!\d)100(?!\d)", "King": r"\bKINGS?\b"}
DEFAULT_SIZE = "Reg"
PACK_PATTERNS = {"HP": r"\b(HP|HARD\s*PACK|BOX|BOXES)\b", "SP": r"\b(SP|SOFT\s*PACK)\b"}
UNKNOWN_PACK = "UNK"

# Style flag patterns for laboratory report descriptions.
REPORT_FLAG_PATTERNS = {
    "f": r"\bF\b|Full\s*Filter",
    "nf": r"\bNF\b|Non[-\s]*Filter",
    "hp": r"\bHP\b|Hard\s*Pack",
    "sp": r"\bSP\b|Soft\s*Pack",
    "ultra_lt": r"Ultra(-|\s*)Lt|Ultra Light|Ultima",
    "lt": r"\bLt\b|Light",
    "ff": r"\bFF\b|Full\s*Flavor",
    "menthol": r"Menthol",
    "generic": r"\bGeneric\b",
    "dlx": r"\bDLX\b|Deluxe",
    "special": r"\bSpecial\b",
    "supslim": r"Sup\s*Slim|Super[-\s]*Slim",
    "slim": r"\bSlims?\b",
}

# Style flag patterns for normalized catalog descriptions.
CATALOG_FLAG_PATTERNS = {
    "menthol": r"MENTHOL",
    "dlx": r"\b(DLX|DELUXE)\b",
    "special": r"\bSPECIAL\b",
    "supslim": r"\b(SUPER\s*SLIM|SUPSLIM)\b",
    "slim": r"\bSLIMS?\b",
    "generic": r"\bGENERIC\b",
    "carton": r"\bCARTONS?\b",
    "single": r"\bSINGLE\b",
    "pack_kw": r"\b(PACK|PK)\b",
}

# A flag stays 0 when the more specific flag it maps to is set.
FLAG_SUPERSEDED_BY = {"lt": "ultra_lt", "slim": "supslim"}

# Keywords that identify non-cigarette tobacco and accessories in catalog descriptions.
NON_CIGARETTE_PATTERN = r"\b(CIGARS?|CGR|CIGARILLOS?|SNUFF|SNF|CHEW|PIPE|ROLLING|POUCH|PAPERS|LIGHTERS?|MATCHES|CUTTER)\b"

# Unit sizes that indicate a carton.
CARTON_SIZE_PATTERN = r"\b10\s*CT\b|\b10\s*PK\b|\bCARTON\b"
PACKS_PER_CARTON = 10.0

# Laboratory measurements in mg, and their averages per product.
MEASURES = ("tar", "nic", "co")
YIELDS = ("tar_mean", "nic_mean", "co_mean")

# Manually curated product flags. The order of OTHER_TOBACCO sets precedence when multiple flags are set.
STYLE_FLAGS = ("dlx", "supslim", "slim", "value_line", "premium", "flavored", "carton")
GENERIC_FLAGS = ("generic", "generic_automated", "generic_hardcoded")
OTHER_TOBACCO = ("cigar", "snuff", "loose_tobacco")

# Flags that are both manually curated and parsed from descriptions.
SHARED_FLAGS = ("dlx", "supslim", "slim", "generic", "carton")

# Display labels for estimation sample variables in report tables.
LABELS = {
    "price": "Price per pack",
    "share": "Market share",
    "tar_mean": "Tar, mg",
    "nic_mean": "Nicotine, mg",
    "co_mean": "Carbon monoxide, mg",
    "dlx": "Deluxe",
    "supslim": "Super slim",
    "slim": "Slim",
    "value_line": "Value line",
    "premium": "Premium",
    "flavored": "Flavored",
    "carton": "Sold by the carton",
    "generic_hardcoded": "Confirmed generic",
}
