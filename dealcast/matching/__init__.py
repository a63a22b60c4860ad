"""Entity resolution: linking the free-text targets of deals to companies and registry units."""
