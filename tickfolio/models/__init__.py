"""Statistical models fitted to prices and holdings."""
