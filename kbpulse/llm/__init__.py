"""Training-data operators for text corpora: search, de-duplication, packing,
formatting, classifiers, decontamination and language-model scoring.

Each module holds one operator with a general interface and one job that
applies it to the standard tables of a data folder.
"""
