"""Reports on the frequency mart: distributions, rankings, map layers and town-level rollups."""
