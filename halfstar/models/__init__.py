"""Rating models: fitting, scoring, saving and loading."""
