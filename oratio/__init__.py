"""oratio: a Spark-native warehouse and report engine for scored speeches.

Parliamentary speeches arrive with five emotion scores (anger, disgust, fear,
joy, sadness). oratio reads such a corpus from CSV or from a typed columnar
file, cleans it, optionally turns each speech's scores into shares of their
total, builds a five-table star warehouse (party, politician, date_dim,
nrc_encoding, speech), checks its keys and references, and ranks speakers by
activity and by mean emotion. Every step is a DataFrame plan that Spark
partitions, shuffles and optimises; nothing passes whole through the driver.
"""

from oratio.schema import EMOTIONS, RAW, PROPORTIONAL, Profile

__all__ = ["EMOTIONS", "RAW", "PROPORTIONAL", "Profile"]
