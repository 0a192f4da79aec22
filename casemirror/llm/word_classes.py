"""Per-language lexicons of closed-class words for the clause grammar. Insults are learned rather than listed.

Contractions and other multi-role words, such as "I'll" or "matarte", map to a sequence of grammar symbols.
"""

from collections.abc import Mapping

from casemirror.llm.grammar import (
    BELIEF,
    DEATH,
    END,
    FILLER,
    FUTURE,
    NEGATION,
    OBJECT,
    PAUSE,
    PERSON,
    QUOTE,
    SPEAKER,
    SPEECH,
    VIOLENCE,
    WISH,
)

# Sentinel token for a line break.
LINE_END = "¶"

PUNCTUATION = {QUOTE: '" “ ” „ « »', PAUSE: ", :", END: f". ! ? ; {LINE_END}"}

ENGLISH = {
    SPEAKER: "i we i'm we're i've we've",
    SPEAKER + FUTURE: "i'll we'll i'd we'd",
    PERSON: "you you're yourself he she they he's she's they're him her them",
    FUTURE: "will shall going gonna want wanna",
    FUTURE + NEGATION: "won't",
    WISH: "should hope wish deserve deserves",
    WISH + NEGATION: "shouldn't",
    VIOLENCE: "kill murder hurt harm beat punch shoot stab strangle choke drown burn torture",
    DEATH: "die dies rot suffer",
    NEGATION: "not no never isn't aren't wasn't weren't don't doesn't didn't wouldn't",
    BELIEF: "think believe mean",
    SPEECH: "say says said write writes wrote call calls called tell tells told shouted yelled claims claimed quoted",
    FILLER: "a an the am is are was were be do does did have has had would to all of that such so really just ever",
    PAUSE: "but because",
}
GERMAN = {
    SPEAKER: "ich wir",
    PERSON: "du dir er ihr ihm",
    OBJECT: "dich euch ihn",
    FUTURE: "werde werden will wollen",
    WISH: "solltest solltet sollst sollte hoffe hoffentlich",
    VIOLENCE: "töten umbringen ermorden erschießen erstechen erwürgen schlagen verprügeln verletzen foltern",
    DEATH: "sterben stirbst stirbt verrecken verreckst",
    NEGATION: "nicht nie niemals kein keine keinen",
    BELIEF: "glaube denke finde meine",
    SPEECH: "sage sagt sagte gesagt schreibt schrieb geschrieben nannte genannt rief behauptet",
    FILLER: "ein eine einen der die das den bin bist ist sind seid war warst habe hat haben zu alle so sehr wirklich",
    PAUSE: "aber sondern weil",
}
FRENCH = {
    SPEAKER: "je nous j'ai",
    SPEAKER + WISH: "j'espère",
    PERSON: "tu toi t'es il elle ils elles",
    OBJECT: "te vous",
    FUTURE: "vais allons veux voulons",
    FUTURE + VIOLENCE: "tuerai tuerons frapperai",
    WISH: "devrais devriez mérites méritez",
    VIOLENCE: "tuer frapper battre abattre poignarder étrangler blesser torturer",
    OBJECT + VIOLENCE: "t'abattre t'étrangler",
    DEATH: "mourir meurs crever crèves",
    NEGATION: "ne pas jamais n'es n'est n'êtes n'ai",
    BELIEF: "pense crois trouve",
    SPEECH: "dis dit disait écrit écrivait traité crié affirme",
    FILLER: "un une le la les de suis es est êtes sont sois ai t'ai a ont que tous très vraiment",
    PAUSE: "mais car",
}
SPANISH = {
    SPEAKER: "yo nosotros nosotras",
    SPEAKER + FUTURE: "voy vamos quiero queremos",
    SPEAKER + FUTURE + VIOLENCE: "mataré mataremos golpearé",
    SPEAKER + SPEECH: "digo dije escribí llamé",
    PERSON: "tú ti usted ustedes él ella ellos ellas",
    OBJECT: "te os eres sois seas",
    WISH: "ojalá espero deberías mereces",
    VIOLENCE: "matar asesinar golpear apuñalar estrangular herir torturar",
    VIOLENCE + OBJECT: "matarte mataros golpearte apuñalarte estrangularte herirte",
    DEATH: "morir morirte mueras muera",
    NEGATION: "no nunca jamás ningún ninguna",
    BELIEF: "creo pienso",
    SPEECH: "dice dijo dijeron escribe escribió llama llamó gritó afirma",
    FILLER: "un una el la los las de a es son era ha han que todos muy tan",
    PAUSE: "pero porque",
}


def _build_lexicon(classes: Mapping[str, str]) -> dict[str, str]:
    return {
        word: symbols
        for mapping in (PUNCTUATION, classes)
        for symbols in mapping
        for word in mapping[symbols].split()
    }


# One lexicon per language, mapping each closed-class word to its grammar symbols.
LEXICONS = tuple(map(_build_lexicon, (ENGLISH, GERMAN, FRENCH, SPANISH)))
