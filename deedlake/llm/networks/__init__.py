"""Two small neural networks used by the classifiers, with manually implemented backpropagation."""
