"""Reports on the fleet, stations, rides and data loads."""
