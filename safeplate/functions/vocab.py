"""Domain vocabularies of the food-safety warehouse.

Every list below is domain data: the label a keyword gives, in priority order.
Order matters wherever a list is scanned first-match-wins, so a label may
appear twice.  The values are plain data and can be replaced by callers.
"""

from __future__ import annotations

# Pathogen keywords (hazard subgroup label, keywords), first match wins.
PATHOGENS: list[tuple[str, list[str]]] = [
    ("Listeria monocytogenes", ["listeria", "listeria monocytogenes", "listeriosis", "l. monocytogenes",
                                "l.monocytogenes", "l. mono", "l.mono"]),
    ("Salmonella", ["salmonella", "salmonellosis", "s. enteritidis", "s. typhimurium"]),
    ("E. coli", ["e. coli", "e.coli", "escherichia coli"]),
    ("Coliforms", ["coliform"]),
    ("E. coli (STEC)", ["stec"]),
    ("E. coli O157:H7", ["o157", "o157:h7"]),
    ("Clostridium botulinum", ["clostridium botulinum", "c. botulinum", "botulism", "botulinum"]),
    ("Campylobacter", ["campylobacter"]),
    ("Staphylococcus aureus", ["staphylococcus", "s. aureus"]),
    ("Bacillus cereus", ["bacillus cereus", "b. cereus"]),
    ("Cronobacter", ["cronobacter"]),
    ("Shigella", ["shigella"]),
    ("Vibrio", ["vibrio"]),
    ("Yersinia", ["yersinia"]),
    ("Clostridium perfringens", ["clostridium perfringens", "c. perfringens"]),
    ("Hepatitis A", ["hepatitis a", "hepatitis"]),
    ("Norovirus", ["norovirus"]),
    ("Cyclospora", ["cyclospora"]),
    ("Cryptosporidium", ["cryptosporidium"]),
    ("Trichinella", ["trichinella"]),
    ("Anisakis", ["anisakis"]),
    ("Aflatoxin (Mold)", ["aflatoxin"]),
    ("Mycotoxin (Mold)", ["mycotoxin"]),
    ("Ochratoxin (Mold)", ["ochratoxin"]),
    ("Patulin (Mold)", ["patulin"]),
    ("Mold", ["mold", "mould"]),
]

# Allergen keywords (subgroup label, keywords); they count only next to an allergen cue.
ALLERGENS: list[tuple[str, list[str]]] = [
    ("Milk", ["milk", "dairy", "lactose", "casein", "whey", "cream", "butter", "cheese"]),
    ("Eggs", ["egg", "eggs", "albumin", "ovalbumin"]),
    ("Wheat", ["wheat"]),
    ("Wheat/Gluten", ["gluten", "barley", "rye", "oats"]),
    ("Peanuts", ["peanut", "peanut protein", "peanuts"]),
    ("Tree Nuts", ["tree nut", "tree nuts"]),
    ("Tree Nuts (Almond)", ["almond", "almonds"]),
    ("Tree Nuts (Walnut)", ["walnut", "walnuts"]),
    ("Tree Nuts (Cashew)", ["cashew", "cashews"]),
    ("Tree Nuts (Pistachio)", ["pistachio", "pistachios"]),
    ("Tree Nuts (Pecan)", ["pecan", "pecans"]),
    ("Tree Nuts (Hazelnut)", ["hazelnut", "hazelnuts"]),
    ("Tree Nuts (Macadamia)", ["macadamia"]),
    ("Tree Nuts (Brazil Nut)", ["brazil nut"]),
    ("Soy", ["soy", "soya", "soybean", "soybeans"]),
    ("Fish", ["fish", "anchovy", "anchovies", "cod", "salmon", "tuna"]),
    ("Shellfish", ["shellfish", "crustacean", "shrimp", "crab", "lobster", "prawn"]),
    ("Molluscs", ["mollusc", "mollusk", "clam", "mussel", "oyster", "squid"]),
    ("Sesame", ["sesame"]),
    ("Celery", ["celery"]),
    ("Mustard", ["mustard"]),
    ("Lupin", ["lupin"]),
    ("Sulphites", ["sulphite", "sulfite", "sulphur dioxide"]),
    ("Milk", ["lactoprotein"]),
    ("Allergens - Other", ["(allergens)"]),
    ("Tree Nuts", ["nuts (allergens)"]),
]

# Phrases that mark an allergen finding (undeclared, cross-contact, ...).
ALLERGEN_CUES: list[str] = [
    "undeclared", "not declared", "may contain", "same equipment", "shared equipment", "presence of",
    "tested positive", "detected", "does not declare", "do not declare", "not list", "without an ingredient",
    "absence of", "did not list", "not on the label", "missing",
]

# Chemical contaminant keywords (subgroup label, keywords), first match wins.
CHEMICALS: list[tuple[str, list[str]]] = [
    ("Lead", ["lead"]),
    ("Mercury", ["mercury"]),
    ("Cadmium", ["cadmium"]),
    ("Arsenic", ["arsenic"]),
    ("Pesticides", ["pesticide", "herbicide", "insecticide", "chlorpyrifos", "dieldrin", "glyphosate"]),
    ("Melamine", ["melamine"]),
    ("Ethylene Oxide", ["ethylene oxide"]),
    ("Dioxins", ["dioxin"]),
    ("PCBs", ["pcb", "polychlorinated"]),
    ("PAHs", ["pah", "benzo[a]pyrene", "benzo(a)pyrene", "polycyclic aromatic"]),
    ("Acrylamide", ["acrylamide"]),
    ("Benzene", ["benzene"]),
    ("Veterinary Drugs", ["veterinary drug", "veterinary medicinal"]),
    ("Antibiotics", ["antibiotic", "chloramphenicol", "nitrofuran", "beta lactam", "beta-lactam"]),
    ("Veterinary Drugs", ["leucomalachite", "malachite green", "clenbuterol"]),
    ("Histamine", ["histamine", "scombroid"]),
    ("Migration (Packaging)", ["(migration)", "migration"]),
    ("Phthalates (Migration)", ["phthalate"]),
    ("DINCH (Migration)", ["dinch"]),
    ("ESBO (Migration)", ["esbo", "epoxidised soybean oil"]),
    ("DOTP (Migration)", ["dotp"]),
    ("Aromatic Amines (Migration)", ["primary aromatic amines"]),
    ("Environmental Pollutants", ["environmental pollutant", "(environmental pollutants)"]),
    ("Pyrrolizidine Alkaloids", ["pyrrolizidine"]),
    ("Plant Alkaloids", ["alkaloid"]),
    ("Natural Toxins", ["natural toxin", "(natural toxins)"]),
    ("Tropane Alkaloids", ["tropane"]),
    ("Cyanide", ["cyanide"]),
    ("Glycoalkaloids", ["glycoalkaloid", "solanine"]),
    ("Undeclared Drugs", ["sildenafil", "tadalafil", "anabolic steroid", "steroid", "picamilon", "hidden drug",
                          "drug ingredient"]),
    ("Unauthorised Substances", ["unapproved ingredient", "unauthorised substance", "unauthorised", "cyclamate",
                                 "kratom", "dmha", "dmaa", "dimethylamylamine", "hordenine"]),
    ("Toxic Plants", ["oleander"]),
    ("Toxic Substances", ["toxic", "poisonous"]),
    ("Cleaning Chemicals", ["cleaning solution", "cleaning agent"]),
    ("3-MCPD", ["3-mcpd", "monochlor"]),
    ("Glycidyl Esters", ["glycidyl"]),
    ("Industrial Contaminants", ["(industrial contaminants)"]),
    ("Process Contaminants", ["(process contaminants)"]),
    ("THC (Cannabis)", ["thc", "tetrahydrocanabinol"]),
    ("CBD (Cannabis)", ["cannabidiol", "cbd"]),
    ("Food Additives Issues", ["tbhq", "tert-butylhydroquinone", "dmps", "dimethyl polysiloxane",
                               "excessive amount"]),
]

# EU notification contaminant keywords (subgroup label, keywords).
RASFF_CONTAMINANTS: list[tuple[str, list[str]]] = [
    ("Veterinary Drug Residues", ["residues of veterinary", "(residues of veterinary"]),
    ("Food Additives Issues", ["food additives", "(food additives", "flavouring"]),
    ("Unauthorised Colors", ["rhodamine"]),
]

# Foreign-object keywords (subgroup label, keywords).
FOREIGN_OBJECTS: list[tuple[str, list[str]]] = [
    ("Metal Fragments", ["metal", "wire"]),
    ("Glass Fragments", ["glass"]),
    ("Plastic Pieces", ["plastic", "polyethylene"]),
    ("Wood Pieces", ["wood"]),
    ("Stones", ["stone"]),
    ("Rubber Pieces", ["rubber"]),
    ("Cloth/Fabric", ["cloth"]),
    ("Bone Fragments", ["bone"]),
    ("Insects", ["insect"]),
    ("Rodent Contamination", ["rodent"]),
    ("Pest Contamination", ["pest"]),
    ("Hair/Foreign Matter", ["hair"]),
    ("Human Body Parts", ["human fingertip"]),
    ("Foreign Matter", ["extraneous", "foreign material", "foreign matter", "foreign object", "foreign body",
                        "foreign bodies"]),
    ("Fragments", ["fragments"]),
    ("Physical Hazard", ["physical hazard"]),
    ("Foreign Matter", ["physical contaminant"]),
]

# Process-issue keywords (hazard group label, keywords).
PROCESS_ISSUES: list[tuple[str, list[str]]] = [
    ("cGMP Issues", ["cgmp", "good manufacturing", "manufacturing practice", "under gmp", "sanitation",
                     "sanitary", "sanitizer", "hygienic", "infestation of mice", "insanitary", "unsanitary"]),
    ("HACCP Issues", ["haccp", "critical control"]),
    ("Manufacturing Issues", ["manufacturing defect", "production error", "process deviation",
                              "equipment failure", "cross-contact", "cross contact", "pasteurization",
                              "pasteurisation"]),
    ("Mislabeling", ["mislabel", "misbranding", "misbrand", "incorrect label", "wrong label", "labeling error",
                     "label error", "packaging error", "wrong package", "does not contain a listing",
                     "fails to list", "labels lack", "labeled in english"]),
    ("Regulatory Issues", ["not fda approved"]),
    ("Refrigeration Issues", ["temperature abuse", "cold chain", "refrigeration", "temperature control",
                              "keep refrigerated", "not held at an appropriate temperature",
                              "holding temperature", "cooler"]),
    ("Under-Processing", ["underprocess", "under-process", "undercook", "under-cook", "insufficient processing",
                          "inadequate processing", "inadequate heat", "low acid", "swollen", "bloated"]),
    ("Packaging Issues", ["packaging defective", "packaging incorrect", "packaging concern", "air space",
                          "(packaging"]),
    ("Composition Issues", ["(composition)", "composition", "vitamin d"]),
    ("GMO Issues", ["genetically modified"]),
    ("Novel Food Issues", ["novel food", "(novel food)"]),
    ("Foodborne Outbreak", ["foodborne outbreak"]),
    ("Mislabeling", ["labelling (labelling", "labelling absent", "labelling incomplete", "labelling incorrect",
                     "expiry date"]),
    ("Under-Processing", ["thermal processing"]),
    ("Manufacturing Issues", ["poor or insufficient controls", "processing defect"]),
    ("Regulatory Issues", ["without inspection", "import violation"]),
    ("Physical Hazard", ["suffocation", "choking", "mouth injury"]),
    ("Quality Issues", ["organoleptic", "acidity", "off-odour", "off-flavour", "spoilage"]),
    ("Foodborne Illness", ["food poisoning"]),
    ("Allergic Reaction", ["allergic reaction"]),
]

# Words that mark a generic biological contamination when no pathogen is named.
BIOLOGICAL_WORDS: list[str] = ["pathogen", "bacteria", "microbial", "microorganism", "contamination",
                               "contaminated"]

# Undeclared colour cues: "undeclared" next to one of these, or one of the direct phrases.
COLOR_WORDS: list[str] = ["color", "colour", "dye"]
COLOR_PHRASES: list[str] = ["fd&c", "artificial color"]

# EU member names as the feeds spell them (Czechia and Czech Republic both appear).
EU_COUNTRIES: list[str] = [
    "Austria", "Belgium", "Bulgaria", "Croatia", "Cyprus", "Czech Republic", "Czechia", "Denmark", "Estonia",
    "Finland", "France", "Germany", "Greece", "Hungary", "Ireland", "Italy", "Latvia", "Lithuania", "Luxembourg",
    "Malta", "Netherlands", "Poland", "Portugal", "Romania", "Slovakia", "Slovenia", "Spain", "Sweden",
]
EFTA_COUNTRIES: list[str] = ["Switzerland", "Norway", "Iceland", "Liechtenstein"]

# Country names whose upper-cased spelling is only a case variant of the harmonized name.
CASE_ONLY_COUNTRIES: list[str] = [c for c in EU_COUNTRIES if c != "Czechia"] + [
    "Switzerland", "Norway", "Iceland", "United Kingdom", "United States", "China", "India", "Brazil",
    "Thailand", "Vietnam", "Indonesia", "Egypt", "Morocco", "Argentina",
]
# Upper-cased spellings that rename the country.
COUNTRY_RENAMES: dict[str, str] = {
    "CZECHIA": "Czech Republic",
    "THE NETHERLANDS": "Netherlands",
    "TURKEY": "Türkiye",
    "TÜRKİYE": "Türkiye",
    "TURKIYE": "Türkiye",
    "VIET NAM": "Vietnam",
    "USA": "United States",
}


def country_aliases() -> dict[str, str]:
    """Upper-cased spelling -> harmonized country name (48 entries)."""
    aliases = {name.upper(): name for name in CASE_ONLY_COUNTRIES}
    aliases.update(COUNTRY_RENAMES)
    return aliases


# US recall classes: class text -> (severity level, score).
US_SEVERITY: dict[str, tuple[str, int]] = {
    "Class I": ("High", 10),
    "Class II": ("Medium", 5),
    "Class III": ("Low", 2),
}

# EU risk decisions (lower-cased) -> (severity level, score).
RASFF_RISK_SEVERITY: dict[str, tuple[str, int]] = {
    "serious": ("High", 10),
    "potentially serious": ("High", 8),
    "potential risk": ("Medium", 5),
    "not serious": ("Low", 2),
}

# EU notification types (lower-cased) -> (severity level, score), in partial-match order.
RASFF_TYPE_SEVERITY: list[tuple[str, str, int]] = [
    ("alert notification", "High", 9),
    ("border rejection notification", "Medium", 6),
    ("information notification for attention", "Medium", 5),
    ("information notification for follow-up", "Medium", 4),
    ("non-compliance notification", "Medium", 5),
    ("alert", "High", 9),
    ("border rejection", "Medium", 6),
    ("information for attention", "Medium", 5),
    ("information for follow-up", "Medium", 4),
    ("information", "Low", 3),
    ("news", "Low", 2),
]

# Old EU notification type names -> current names (exact match).
RASFF_TYPE_RENAMES: dict[str, str] = {
    "alert": "alert notification",
    "border rejection": "border rejection notification",
    "information for attention": "information notification for attention",
    "information for follow-up": "information notification for follow-up",
}

# UK alert types -> (severity level, score); anything else is Medium 5.
UK_SEVERITY: dict[str, tuple[str, int]] = {
    "Allergy Alert": ("High", 8),
    "Product Recall": ("High", 9),
    "Food Alert For Action": ("High", 10),
}
# UK alert type URI suffix markers, checked in this order for each URI.
UK_TYPE_MARKERS: list[tuple[str, str]] = [
    ("/AA", "Allergy Alert"),
    ("/PRIN", "Product Recall"),
    ("/FAFA", "Food Alert For Action"),
]

# Keyword product categories, first group with a matching keyword wins.
PRODUCT_CATEGORIES: list[tuple[str, list[str]]] = [
    ("Meat/Poultry", ["beef", "steak", "burger", "meat", "pork", "chicken", "poultry", "turkey"]),
    ("Fish/Seafood", ["fish", "salmon", "tuna", "seafood", "shrimp", "crab"]),
    ("Dairy", ["milk", "cheese", "dairy", "yogurt", "butter", "cream"]),
    ("Vegetables", ["vegetable", "lettuce", "spinach", "tomato", "salad"]),
    ("Fruits", ["fruit", "apple", "orange", "berry", "grape"]),
    ("Nuts/Seeds", ["nut", "peanut", "almond", "cashew"]),
    ("Bakery", ["bread", "bakery", "cookie", "cake", "pastry"]),
    ("Confectionery", ["candy", "chocolate", "sweet"]),
    ("Spices/Seasonings", ["spice", "seasoning", "herb"]),
    ("Dietary Supplements", ["supplement", "vitamin", "dietary"]),
]

# Product category (keyword or EU category) -> product type, matched case-insensitively.
CATEGORY_PRODUCT_TYPES: list[tuple[str, list[str]]] = [
    ("Fresh Produce", ["fruits and vegetables", "Fruits", "Vegetables"]),
    ("Fresh Protein", ["poultry meat and poultry meat products", "Meat/Poultry",
                       "meat and meat products (other than poultry)", "poultry", "meat"]),
    ("Seafood", ["fish and fish products", "Fish/Seafood", "fish", "bivalve molluscs and products thereof",
                 "crustaceans and products thereof", "cephalopods and products thereof"]),
    ("Dairy", ["Dairy", "milk and milk products"]),
    ("Bakery/Grains", ["cereals and bakery products", "Bakery", "cereals/bakery"]),
    ("Nuts/Seeds", ["nuts, nut products and seeds", "Nuts/Seeds", "nuts/seeds"]),
    ("Ingredients", ["herbs and spices", "Spices/Seasonings", "herbs/spices", "food additives and flavourings"]),
    ("Supplement", ["dietetic foods, food supplements and fortified foods",
                    "dietetic foods, food supplements, fortified foods", "Dietary Supplements", "supplements"]),
    ("Ready-to-Eat", ["prepared dishes and snacks", "ices and desserts"]),
    ("Confectionery", ["confectionery", "Confectionery", "cocoa and cocoa preparations, coffee and tea"]),
    ("Processed", ["soups, broths, sauces and condiments", "fats and oils"]),
    ("Beverage", ["alcoholic beverages", "non-alcoholic beverages", "water for human consumption"]),
    ("Animal Feed", ["feed materials", "pet food", "compound feeds", "feed additives", "feed premixtures"]),
    ("Non-Food", ["food contact materials", "materials and articles intended to come into contact with foodstuffs"]),
]
# Substring fallbacks on the lower-cased category, in order.
CATEGORY_TYPE_FALLBACKS: list[tuple[list[str], str]] = [
    (["meat", "poultry"], "Fresh Protein"),
    (["fish", "seafood"], "Seafood"),
    (["dairy", "milk"], "Dairy"),
    (["vegetable", "fruit"], "Fresh Produce"),
    (["supplement", "vitamin"], "Supplement"),
    (["feed", "pet food"], "Animal Feed"),
]

# Adverse-event industry names -> product type (exact, case-sensitive).
INDUSTRY_PRODUCT_TYPES: list[tuple[str, list[str]]] = [
    ("Supplement", ["Vit/Min/Prot/Unconv Diet(Human/Animal)", "Dietary Conventional Foods/Meal Replacements",
                    "Powder Formula"]),
    ("Fresh Produce", ["Vegetables/Vegetable Products", "Fruit/Fruit Prod", "Prep Salad Prod"]),
    ("Nuts/Seeds", ["Nuts/Edible Seed"]),
    ("Seafood", ["Fishery/Seafood Prod"]),
    ("Dairy", ["Milk/Butter/Dried Milk Prod", "Ice Cream Prod", "Cheese/Cheese Prod"]),
    ("Fresh Protein", ["Egg/Egg Prod", "Meat, Meat Products And Poultry"]),
    ("Bakery/Grains", ["Bakery Prod/Dough/Mix/Icing", "Cereal Prep/Breakfast Food",
                       "Whole Grain/Milled Grain Prod/Starch"]),
    ("Beverage", ["Soft Drink/Water", "Coffee/Tea"]),
    ("Confectionery", ["Candy W/O Choc/Special/Chew Gum", "Choc/Cocoa Prod"]),
    ("Ready-to-Eat", ["Mult Food Dinner/Grav/Sauce/Special", "Soup", "Baby Food Products", "Snack Food Item"]),
    ("Ingredients", ["Spices, Flavors And Salts", "Food Additives (Human Use)", "Dressings/Condiments"]),
    ("Processed", ["Food Service/Convnce Store", "Macaroni/Noodle Prod"]),
]

# Adverse-event outcome flags: column name -> outcome text.
OUTCOME_FLAGS: list[tuple[str, str]] = [
    ("has_hospitalization", "Hospitalization"),
    ("has_emergency_room", "Visited Emergency Room"),
    ("has_death", "Death"),
    ("has_life_threatening", "Life Threatening"),
    ("has_disability", "Disability"),
    ("has_allergic_reaction", "Allergic Reaction"),
    ("has_healthcare_visit", "Visited a Health Care Provider"),
]

# Species of the FSIS species workbook, by grid row 3 to 9.
FSIS_SPECIES: list[str] = [
    "Beef", "Mixed", "Pork/Swine", "Poultry/Chicken/Egg Products", "Lamb/Sheep/Ovine/Goat",
    "Siluriformes (Fish)", "Turkey",
]

# Dashboard colours per severity level.
SEVERITY_COLORS: dict[str, str] = {"High": "#FF4444", "Medium": "#FFAA00", "Low": "#44AA44"}
MIXED_SEVERITY_COLOR = "#888888"

# Alert message defaults for empty fields.
ALERT_DEFAULTS: dict[str, str] = {
    "source": "FDA",
    "recall_number": "N/A",
    "product_description": "Product description not available",
    "reason_for_recall": "Not specified",
    "recalling_firm": "Not specified",
    "distribution_pattern": "Not specified",
}
ALERT_SUBJECT = "[URGENT] {n} New FDA Class I Recall(s) Detected"

# Postal codes and names of the US states, the capital's district and Puerto Rico.
US_PLACES: dict[str, str] = {
    "AL": "Alabama", "AK": "Alaska", "AZ": "Arizona", "AR": "Arkansas", "CA": "California", "CO": "Colorado",
    "CT": "Connecticut", "DE": "Delaware", "DC": "District of Columbia", "FL": "Florida", "GA": "Georgia",
    "HI": "Hawaii", "ID": "Idaho", "IL": "Illinois", "IN": "Indiana", "IA": "Iowa", "KS": "Kansas", "KY": "Kentucky",
    "LA": "Louisiana", "ME": "Maine", "MD": "Maryland", "MA": "Massachusetts", "MI": "Michigan", "MN": "Minnesota",
    "MS": "Mississippi", "MO": "Missouri", "MT": "Montana", "NE": "Nebraska", "NV": "Nevada", "NH": "New Hampshire",
    "NJ": "New Jersey", "NM": "New Mexico", "NY": "New York", "NC": "North Carolina", "ND": "North Dakota",
    "OH": "Ohio", "OK": "Oklahoma", "OR": "Oregon", "PA": "Pennsylvania", "PR": "Puerto Rico", "RI": "Rhode Island",
    "SC": "South Carolina", "SD": "South Dakota", "TN": "Tennessee", "TX": "Texas", "UT": "Utah", "VT": "Vermont",
    "VA": "Virginia", "WA": "Washington", "WV": "West Virginia", "WI": "Wisconsin", "WY": "Wyoming",
}
