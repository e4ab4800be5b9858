"""Stop words. Their frequency in a text distinguishes prose from lists, menus and keyword spam."""

# The most common articles, pronouns, prepositions, conjunctions and auxiliary verbs in each language.
_BY_LANGUAGE = {
    "English": "a about after all also an and are as at be been but by can for from had has have he her his how i if "
    "in into is it its more my no not of on one or our out she so than that the their them then there these they this "
    "to up was we were what when which who will with would you your",
    "French": "à au aux avec ce ces cette comme dans de des du elle en est et être il ils je la le les leur lui mais "
    "ne nous on ont ou où par pas plus pour que qui sa se ses son sont sur tout un une vous",
    "German": "aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat "
    "ich im in ist mit nach nicht noch nur oder sich sie sind so über um und von vor war wie wir wird zu zum zur",
    "Spanish": "a al como con de del el ella en entre era es esta este fue ha la las le lo los más me muy no o para "
    "pero por que se sin sobre son su sus un una y ya",
}

STOP_WORDS = frozenset(
    word for words in _BY_LANGUAGE.values() for word in words.split()
)
