"""Writers for the leaderboard documents and the record tables."""

__all__ = []
