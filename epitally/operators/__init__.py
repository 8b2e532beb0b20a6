"""Generic DataFrame operators for keyed, time series and spatial data, with no disease-specific logic."""
