"""Query plans over the sales sheet, the platform lookup and the weekly feed."""
