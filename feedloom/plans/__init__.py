"""Feed planning: request settings, module selection, and assembly of module outputs into a feed."""
