"""Predictive models. Each trains on data before a cutoff and reports actual outcomes after it where available."""
