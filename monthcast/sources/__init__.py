"""Reading feeds, landing manifests and contracts; writing and reading stored tables."""

from monthcast.sources.feeds import FeedContract, FeedSet, read_feed_set
from monthcast.sources.routing import route_files

__all__ = ["FeedContract", "FeedSet", "read_feed_set", "route_files"]
