"""DataFrame -> DataFrame operators over engagement, search and registry data."""
