"""Domain constants shared by the jobs.

These values are part of the behaviour users rely on (country lists, indicator
ids, labels, markers), so they are stated once here in plain form.
"""

# The five listed Sahel countries, by name and by ISO alpha-3 code.
SAHEL_COUNTRIES = ("Burkina Faso", "Chad", "Mali", "Mauritania", "Niger")
SAHEL_ISO3 = ("BFA", "TCD", "MLI", "MRT", "NER")

# The 13 listed survey indicator ids, in their published order.
LISTED_INDICATORS = (
    "ED_GARS_B_BTH",
    "ED_GARP_B_BTH",
    "ED_LITR_M_LIT",
    "ED_LITR_W_LIT",
    "EIP_NEET_SEX_NB",
    "ED_GARS_B_GPI",
    "ED_GARP_B_GPI",
    "HC_WIXQ_P_4TH",
    "HC_WIXQ_P_MID",
    "HC_WIXQ_P_HGH",
    "HC_WIXQ_P_LOW",
    "HC_WIXQ_P_2ND",
    "ED_EDAT_B_MYR",
)

WOMEN_LITERACY = "ED_LITR_W_LIT"
MEN_LITERACY = "ED_LITR_M_LIT"
PRIMARY_ATTENDANCE = "ED_GARP_B_BTH"
SECONDARY_ATTENDANCE = "ED_GARS_B_BTH"
PRIMARY_PARITY = "ED_GARP_B_GPI"
SECONDARY_PARITY = "ED_GARS_B_GPI"
# Wealth quintile ids, lowest to highest.
WEALTH_QUINTILES = (
    ("lowest", "HC_WIXQ_P_LOW"),
    ("second", "HC_WIXQ_P_2ND"),
    ("middle", "HC_WIXQ_P_MID"),
    ("fourth", "HC_WIXQ_P_4TH"),
    ("highest", "HC_WIXQ_P_HGH"),
)

DEFAULT_INDICATOR_LABEL = "Women who are literate"

# Event type counted as violence against civilians (exact text).
CIVILIAN_EVENT_TYPE = "Violence against civilians"

# Whole-cell markers that mean "no data" in the risk workbooks.
NULL_MARKERS = ("x", "()", "(0-10)", "(0-50)", "(0-100%)", "(1-191)")

# Sheet of a risk workbook that holds the scores.
RISK_SCORE_SHEET = "Scores (a-z)"

# The 12 risk scores, by their cleaned header names.
RISK_SCORES = (
    "risk",
    "vulnerability",
    "socio_economic_vulnerability",
    "inequality",
    "health_conditions",
    "lack_of_coping_capacity",
    "food_insecurity_probability",
    "physical_exposure_to_flood",
    "land_degradation",
    "droughts_probability_and_historical_impact",
    "political_violence",
    "access_to_health_care",
)

# English month names, full and three-letter, used by the day-first date rule.
MONTH_NAMES = (
    ("january", "jan", 1),
    ("february", "feb", 2),
    ("march", "mar", 3),
    ("april", "apr", 4),
    ("may", "may", 5),
    ("june", "jun", 6),
    ("july", "jul", 7),
    ("august", "aug", 8),
    ("september", "sep", 9),
    ("october", "oct", 10),
    ("november", "nov", 11),
    ("december", "dec", 12),
)

# National series: topic, indicator code and label used by the education queries.
OUT_OF_SCHOOL = ("out_of_school_primary", "SE.PRM.UNER.FE.ZS", "SE.PRM.UNER.MA.ZS")
PRIMARY_COMPLETION = ("completion_by_gend_income", "SE.PRM.CMPT.FE.ZS", "SE.PRM.CMPT.MA.ZS")
SECONDARY_COMPLETION = (
    "completion_by_gend_income",
    "SE.SEC.CMPT.LO.FE.ZS",
    "SE.SEC.CMPT.LO.MA.ZS",
)

GENDER_PARITY_TOPIC = "gend_parity"
GENDER_PARITY_LEVELS = (
    ("School enrollment, primary (gross), gender parity index (GPI)", "Primary"),
    ("School enrollment, secondary (gross), gender parity index (GPI)", "Secondary"),
    ("School enrollment, tertiary (gross), gender parity index (GPI)", "Tertiary"),
)
GENDER_PARITY_INDICATORS = ("SE.ENR.PRIM.FM.ZS", "SE.ENR.SECO.FM.ZS", "SE.ENR.TERT.FM.ZS")

ENROLMENT_TOPIC = "school_enrol_funnel"
ENROLMENT_LEVELS = (
    ("School enrollment, primary (% gross)", "Primary"),
    ("School enrollment, secondary (% gross)", "Secondary"),
    ("School enrollment, tertiary (% gross)", "Tertiary"),
)
ENROLMENT_INDICATORS = ("SE.PRM.ENRR", "SE.SEC.ENRR", "SE.TER.ENRR")

PUPIL_TEACHER_TOPIC = "pupil_teacher_ratio"
PUPIL_TEACHER_STAGES = (
    "Pupil-teacher ratio, primary",
    "Pupil-teacher ratio, lower secondary",
    "Pupil-teacher ratio, upper secondary",
)
PUPIL_TEACHER_INDICATORS = ("SE.PRM.ENRL.TC.ZS", "SE.SEC.ENRL.LO.TC.ZS", "SE.SEC.ENRL.UP.TC.ZS")

# Headline status thresholds.
FATALITY_DANGER_ABOVE = 10
PUPIL_TEACHER_DANGER_ABOVE = 40
PUPIL_TEACHER_WARNING_ABOVE = 20

# First year of the default year range of the series queries.
SERIES_FIRST_YEAR = 2010
