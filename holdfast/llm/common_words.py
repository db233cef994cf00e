"""Stop words: articles, conjunctions, prepositions and forms of "to be" and "to have"."""

ENGLISH = "a an and are as at be by for from had has have in is it of on or that the this to was with"
FRENCH = "au aux avec ce dans de des du en est et la le les ou par pas pour que qui sur un une"
GERMAN = "auf das dem den der des die ein eine für hat im in ist mit nicht sich sind und von zu"
SPANISH = "al con de del el en es la las lo los no para por que se son su un una y"

COMMON_WORDS = tuple(sorted(set(f"{ENGLISH} {FRENCH} {GERMAN} {SPANISH}".split())))
