"""Jobs that combine sources, functions and operators; each runnable over a data folder."""
