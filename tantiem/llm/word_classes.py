"""Gazetteers whose words share one tagger feature, so training on one word generalises to the rest.

Word shape alone cannot distinguish "Anna Berg" from "Customer Service". A class does not determine
the tag by itself: the tagger learns its weights as for any other word. Matching is case-insensitive.
"""

# Common English, German, French and Spanish given names that are not also ordinary English words.
GIVEN_NAMES = """
    Adam Ahmed Alejandro Alexander Alice Amanda Andrea Andreas Andrew Angela Anna Anne Anthony
    Antoine Antonio Barbara Benjamin Brian Camille Carlos Carmen Catherine Charles Charlotte
    Christine Christopher Claire Daniel David Deborah Diego Edward Elena Elizabeth Emily Emma Eric
    Fatima Francisco George Hannah Hans Helen Henry Isabel Jacques James Jane Jason Javier Jean
    Jennifer Jessica John Jonathan Jorge Jose Joseph Joshua Juan Julia Julie Karen Karl Kevin Klaus
    Laura Linda Lisa Louis Lucia Luis Manuel Margaret Maria Marie Martin Mary Matthew Michael Michel
    Michelle Miguel Mohammed Monika Nancy Nathalie Nicolas Nicole Oliver Olivia Pablo Patricia
    Patrick Paul Pedro Peter Petra Philippe Pierre Rachel Rebecca Richard Robert Sabine Samuel
    Sandra Sarah Sofia Sophie Stefan Stephen Steven Susan Thomas Timothy Ursula William Wolfgang
""".split()

# Street name suffixes, in full and abbreviated.
STREET_WORDS = (
    "Ave Avenue Blvd Boulevard Drive Lane Ln Rd Road St Street Terrace".split()
)

# Suffixes of department names, job titles and organisation names.
OFFICE_WORDS = """
    Agency Board Center Centre Committee Company Corporation Council Department Desk Foundation Group
    Inc Institute Ltd Manager Office Officer Resources Sales Service Services Support Team University
""".split()

# Context words indicating that a hexadecimal string is a digest rather than a secret.
DIGEST_WORDS = "checksum commit digest etag md5 revision sha sha1 sha256".split()

WORD_CLASSES = (GIVEN_NAMES, STREET_WORDS, OFFICE_WORDS, DIGEST_WORDS)
