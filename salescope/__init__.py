"""salescope: video-game sales analytics as Spark DataFrame operators.

Load a raw sales sheet, type it, reconcile stated totals with their regional
parts, rank rows reproducibly on any number of partitions, attach title,
publisher, platform and genre totals, and answer leaderboard, market-share,
trend, data-quality and weekly-feed questions.
"""

__version__ = "0.1.0"
