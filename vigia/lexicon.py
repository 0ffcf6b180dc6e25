"""Vocabularies of the default Spanish (Peruvian election) profile.

Every operator takes its vocabulary as an argument; these constants are only the defaults. The values
must stay exactly as written (spelling, accents and order), because results list matched terms in
vocabulary order and spelling.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Hate lexicon: racist, terror-branding, misogynist and classist terms, in reporting order.
HATE_TERMS: tuple[str, ...] = (
    "cholo", "cholito", "indio", "serrano", "selvático", "zambito",
    "negrito", "asiático de mierda", "awelo",
    "terruco", "terrucos", "comunista", "caviares", "caviar",
    "marxista", "chavista", "senderista",
    "feminazi", "hembrista",
    "chusma", "huachafo", "pituco de mierda",
)

# Terror-branding ("terruqueo") patterns, applied to cleaned text in this order.
TERRUCO_PATTERNS: tuple[str, ...] = (
    r"terruc[oa]s?",
    r"senderi[sz]ta",
    r"comu?ni[sz]ta",
    r"caviar",
    r"humal[ai]sta",
    r"castrista",
    r"narcoterror",
)

# Political keywords per side; the words "izquierda" and "derecha" themselves are not keywords.
LEFT_TERMS: tuple[str, ...] = (
    "comunismo", "socialismo", "colectivismo", "expropiar", "estatizar",
    "sindicato", "huelga", "obrero", "Castillo", "Perú Libre",
)
RIGHT_TERMS: tuple[str, ...] = (
    "empresa", "libre mercado", "inversión", "privatizar", "orden",
    "fujimorismo", "Fujimori", "PPC", "Renovación Popular", "Fuerza Popular",
)

# Discrimination categories, in reporting order; a term may belong to two categories.
DISCRIMINATION_CATEGORIES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("racial", ("cholo", "indio", "serrano", "zambo", "negro", "chino")),
    ("genero", ("feminazi", "bruja", "hembrista", "machista")),
    ("clase", ("chusma", "marginal", "huachafo", "pituco")),
    ("regional", ("serrano", "selvático", "limeño de mierda", "provinciano")),
)

# Sentiment lexicon: exact tokens, no folding and no plurals.
POSITIVE_WORDS: tuple[str, ...] = (
    "bueno", "bien", "excelente", "mejor", "progreso", "esperanza",
    "paz", "desarrollo", "correcto", "apoyo", "gracias",
)
NEGATIVE_WORDS: tuple[str, ...] = (
    "malo", "mal", "terrible", "corrupto", "ladron", "mentira",
    "asco", "odio", "mierda", "desgracia", "fracaso", "robo",
)
NEGATIONS: tuple[str, ...] = ("no", "nunca", "jamás", "ningún", "nada")

# Campaign topics with their keywords (lower case, without accents), in reporting order.
TOPIC_KEYWORDS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("politica", (
        "politica", "politico", "gobierno", "congreso", "presidente", "presidenta",
        "ministro", "ministra", "elecciones", "eleccion", "electoral", "candidato",
        "candidata", "campana", "partido", "voto", "votar", "votos", "izquierda",
        "derecha", "comunista", "caviar", "terruco", "terruqueo", "terrorista",
        "terrorismo", "sendero", "senderista",
        "fujimori", "keiko", "castillo", "cerron", "boluarte", "dina", "vizcarra",
        "toledo", "humala", "fuerza popular", "peru libre", "golpe", "vacancia",
    )),
    ("economia", (
        "economia", "inflacion", "precio", "precios", "sueldo", "sueldos", "trabajo",
        "empleo", "desempleo", "dolar", "pobreza", "inversion", "impuesto", "impuestos",
        "tributaria", "gas", "combustible", "canasta", "salario", "recesion",
    )),
    ("seguridad", (
        "crimen", "delincuencia", "policia", "homicidio", "robo", "robos", "extorsion",
        "narcotrafico", "sicario", "sicariato", "inseguridad", "pandilla", "asesinato",
        "secuestro", "balacera", "criminalidad", "hampa",
    )),
    ("corrupcion", (
        "corrupto", "corrupcion", "coima", "soborno", "lavado", "fiscalia", "prision",
        "investigado", "fiscal", "odebrecht", "mafia", "peculado", "impunidad",
    )),
    ("derechos_humanos", (
        "derechos", "libertad", "democracia", "dictadura", "represion",
        "manifestacion", "protesta", "protestas", "detencion", "tortura",
        "racismo", "racista", "discriminacion", "xenofobia", "machismo",
        "feminicidio", "igualdad", "muertos", "fallecidos",
    )),
    ("medioambiente", (
        "clima", "amazonia", "mineria", "contaminacion", "petroleo", "deforestacion",
        "rio", "rios", "indigena", "indigenas", "territorio", "derrame", "ambiental",
        "selva",
    )),
    ("educacion", (
        "escuela", "universidad", "maestro", "maestros", "educacion", "estudiante",
        "estudiantes", "curriculum", "beca", "becas", "colegio", "docente", "sunedu",
    )),
)
OTHER_TOPIC = "otros"

# Spanish stop words dropped from keyword counts and TF-IDF terms (exact tokens).
STOP_WORDS: tuple[str, ...] = (
    "de", "la", "el", "en", "y", "a", "los", "del", "se", "las",
    "un", "por", "con", "que", "para", "una", "su", "al", "es", "lo",
    "no", "mas", "ya", "le", "me", "mi", "te", "tu", "ese", "esa",
)

# Target terms of the co-occurrence graph, found as plain substrings of the lower-cased text.
GRAPH_TARGETS: tuple[str, ...] = (
    "terruco", "cholo", "comunista", "caviar", "serrano", "feminazi",
    "corrupto", "chavista", "narco", "senderista", "ladron", "chusma",
)

# Parties with their lower-case aliases, found as plain substrings of the lower-cased text.
PARTIES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Peru Libre", ("castillo", "peru libre", "cerron")),
    ("Fuerza Popular", ("fujimori", "fuerza popular", "keiko")),
    ("Renovacion Popular", ("lopez aliaga", "renovacion popular", "porky")),
    ("Alianza para el Progreso", ("acuna", "app")),
    ("Partido Morado", ("partido morado", "sagasti")),
)

# Language markers for the Spanish filter: substrings of ' ' + lower(text) + ' '.
SPANISH_MARKERS: tuple[str, ...] = (
    " que ", " los ", " las ", " una ", " por ", " con ", " del ", " para ", " más ",
    " qué ", " año", " el ", " la ", " de ", " no ", " es ", "ñ", "á", "é", "í", "ó", "ú",
)
ENGLISH_MARKERS: tuple[str, ...] = (
    " the ", " and ", " you ", " for ", " that ", " with ", " this ", " are ",
    " have ", " not ", " your ", " they ", " what ",
)


@dataclass(frozen=True)
class Lexicon:
    """One classification profile. Pass a custom instance to classify with other vocabularies."""

    hate_terms: tuple[str, ...] = HATE_TERMS
    terruco_patterns: tuple[str, ...] = TERRUCO_PATTERNS
    left_terms: tuple[str, ...] = LEFT_TERMS
    right_terms: tuple[str, ...] = RIGHT_TERMS
    discrimination: tuple[tuple[str, tuple[str, ...]], ...] = DISCRIMINATION_CATEGORIES
    positive_words: tuple[str, ...] = POSITIVE_WORDS
    negative_words: tuple[str, ...] = NEGATIVE_WORDS
    negations: tuple[str, ...] = NEGATIONS
    topics: tuple[tuple[str, tuple[str, ...]], ...] = field(default=TOPIC_KEYWORDS)

    @property
    def topic_labels(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.topics) + (OTHER_TOPIC,)


DEFAULT = Lexicon()
