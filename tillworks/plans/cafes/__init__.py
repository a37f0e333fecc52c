"""Normalization of daily reports into restaurants, managers, tenures and sales, plus menu, trend and spatial analyses."""
