"""Jobs for saved boards: cells, placement claims, cell writes and recorded games."""
