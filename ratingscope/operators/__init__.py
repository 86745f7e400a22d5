"""DataFrame-to-DataFrame operators: catalog, submissions, split, popularity, model, serving, details cache and evaluation."""
