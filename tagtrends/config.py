"""Default settings of the trending jobs.

The configured subscription and board: English posts, the keyword '#', one
box of about one degree around the San Francisco bay area, a one-minute
refresh and a top-10 board.
"""

from __future__ import annotations

# Subscription: languages, tracked keywords, and boxes as (west, south, east, north).
LANGUAGES: tuple[str, ...] = ("en",)
KEYWORDS: tuple[str, ...] = ("#",)
BOXES: tuple[tuple[float, float, float, float], ...] = ((-122.75, 36.8, -121.75, 37.8),)

# Markers of the two tag kinds.
HASHTAG = "#"
MENTION = "@"

# A tag piece must have more than two code points, the marker included.
MIN_TAG_LENGTH = 3

# Refresh interval: one arrival batch per 60 seconds.
BATCH_SECONDS = 60

# Size of a published leaderboard.
TOP_K = 10

# Forwarding progress is reported at every multiple of this many posts.
PROGRESS_EVERY = 100
