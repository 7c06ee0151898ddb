"""Multiway decision trees and attribute statistics for categorical data, on Apache Spark."""

from gainwood.operators.domains import clean_rows, declared_task, observed_task
from gainwood.operators.evaluation import accuracy, confusion_matrix
from gainwood.operators.features import HELPFULNESS, featurize
from gainwood.operators.gain import information_gain
from gainwood.operators.model import TreeModel
from gainwood.operators.sampling import keyed_split, random_split, stratified_split
from gainwood.operators.training import classify_table, train_tree
from gainwood.sources.review_files import ReviewFiles, extract_fields
from gainwood.sources.versioned import VersionedTable
from gainwood.task import Attribute, Task

__all__ = [
    "HELPFULNESS",
    "Attribute",
    "ReviewFiles",
    "Task",
    "TreeModel",
    "VersionedTable",
    "accuracy",
    "classify_table",
    "clean_rows",
    "confusion_matrix",
    "declared_task",
    "extract_fields",
    "featurize",
    "information_gain",
    "keyed_split",
    "observed_task",
    "random_split",
    "stratified_split",
    "train_tree",
]
