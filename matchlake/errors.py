"""Custom exceptions raised by jobs."""


class MatchlakeError(Exception):
    """Base class of every error raised by this library."""


class MissingTable(MatchlakeError):
    """A required table does not exist in the warehouse."""


class MissingSnapshot(MatchlakeError):
    """A load requires a snapshot, but none exists in its folder."""


class EndpointNotUsable(MatchlakeError):
    """An endpoint is unknown, is disabled or has no URL template."""


class LoadCancelled(MatchlakeError):
    """An atomic load was aborted without changes because of a rejected file or duplicate key."""


class ConcurrentWrite(MatchlakeError):
    """Another process committed to the output folder while this one was running."""


class RefreshFailed(MatchlakeError):
    """Some steps of a warehouse run failed. Steps that do not depend on them have completed."""
