"""DataFrame -> DataFrame analyses over the sales schema."""
