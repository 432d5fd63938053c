"""Sessionize the event log into games, score them and report on gameplay."""
